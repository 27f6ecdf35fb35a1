-- uses: latest_seats, started_events
WITH coming AS (
    SELECT performance_id AS id, title, starts_utc
    FROM started_events WHERE starts_utc > TIMESTAMP '2024-10-24 11:00:00'
    QUALIFY row_number() OVER (PARTITION BY performance_id ORDER BY starts_utc, title) = 1
)
SELECT performance_id,
    row_number() OVER (PARTITION BY performance_id ORDER BY price, seat_id, section_id)::INT
        AS choice_no,
    title, starts_utc, seat_id, section_id, seat_name, zone_name, price
FROM latest_seats JOIN coming ON id = performance_id::VARCHAR
WHERE is_available AND price IS NOT NULL
QUALIFY choice_no <= 5
