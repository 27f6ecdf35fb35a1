-- uses: lowest_offers
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY performance_id, zone_id ORDER BY polled_at)
        - row_number() OVER (PARTITION BY performance_id, zone_id, price ORDER BY polled_at) AS run
    FROM lowest_offers
)
SELECT performance_id, zone_id, min(polled_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY performance_id, zone_id ORDER BY valid_from) AS valid_to,
    price, count(*) AS poll_count
FROM numbered GROUP BY performance_id, zone_id, price, run
