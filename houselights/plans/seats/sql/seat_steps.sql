-- Each observation of a seat that has a status, with the ones before and after it.
-- uses: distinct_seats
SELECT *, lag(polled_at) OVER seat AS previous_at, lag(seat_status_id) OVER seat AS previous_status,
    lead(polled_at) OVER seat AS next_at, lead(seat_status_id) OVER seat AS next_status
FROM distinct_seats WHERE seat_status_id IS NOT NULL
WINDOW seat AS (PARTITION BY performance_id, seat_id, section_id ORDER BY polled_at)
