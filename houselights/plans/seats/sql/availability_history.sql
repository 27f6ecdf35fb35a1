-- uses: distinct_seats
SELECT *, free_count - lag(free_count) OVER history AS free_change,
    min(free_count) OVER history AS lowest_free_so_far
FROM (
    SELECT performance_id, polled_at, count(*) AS seat_count,
        count(*) FILTER (seat_status_id = 0) AS free_count,
        count(*) FILTER (seat_status_id = 4) AS basket_count
    FROM distinct_seats GROUP BY ALL
)
WINDOW history AS (PARTITION BY performance_id ORDER BY polled_at)
