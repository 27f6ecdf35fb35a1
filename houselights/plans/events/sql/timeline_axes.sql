-- uses: events_timeline
SELECT DISTINCT venue_id, local_time, local_time[:5] AS tick_label,
    dense_rank() OVER (PARTITION BY venue_id ORDER BY local_time)::INT AS tick_no,
    TIMESTAMP '2024-10-24 06:00:00' AS range_start_utc,
    max(bar_end_utc) OVER (PARTITION BY venue_id) + INTERVAL 24 HOUR AS range_end_utc
FROM events_timeline
