-- uses: named_zones
SELECT * EXCLUDE (polled_at), count(DISTINCT polled_at) AS poll_count,
    max(polled_at) AS last_polled_at
FROM named_zones GROUP BY ALL
