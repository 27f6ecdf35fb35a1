SELECT performance_id, seat_id, section_id, polled_at, seat_status_id, zone_id,
    coalesce(seat_status_id = 0, false) AS is_available, min(polled_at) OVER seat AS first_polled_at
FROM seat_polls
WINDOW seat AS (PARTITION BY performance_id, seat_id, section_id)
QUALIFY row_number() OVER (seat ORDER BY polled_at DESC) = 1
