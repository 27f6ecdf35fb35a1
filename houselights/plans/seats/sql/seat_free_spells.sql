-- uses: seat_steps
SELECT performance_id, seat_id, section_id, min(polled_at) AS first_free_at,
    max(polled_at) AS last_free_at, count(*) AS poll_count,
    last(next_at ORDER BY polled_at) AS taken_at,
    last(next_status ORDER BY polled_at) AS taken_status_id, taken_before > 0 AS is_return
FROM (
    SELECT *, count(*) FILTER (seat_status_id <> 0)
        OVER (PARTITION BY performance_id, seat_id, section_id ORDER BY polled_at) AS taken_before
    FROM seat_steps
)
WHERE seat_status_id = 0
GROUP BY performance_id, seat_id, section_id, taken_before
