-- uses: status_lists, distinct_seats
WITH asked AS (
    SELECT request_id, try_cast(performance_ref AS BIGINT) AS performance_id, requested_at,
        CASE WHEN len(statuses) = 0 THEN [0] ELSE statuses END AS statuses
    FROM status_lists WHERE @digits(performance_ref)
), answered AS (
    SELECT a.*, polled_at
    FROM asked a ASOF LEFT JOIN (SELECT DISTINCT performance_id, polled_at FROM seat_polls) p
        ON a.performance_id = p.performance_id AND requested_at >= polled_at
)
SELECT request_id, performance_id, polled_at,
    CASE WHEN polled_at IS NOT NULL THEN count(*) FILTER (list_contains(statuses, seat_status_id))
    END AS available_count
FROM answered LEFT JOIN distinct_seats USING (performance_id, polled_at)
GROUP BY request_id, performance_id, polled_at
