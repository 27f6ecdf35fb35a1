-- uses: task_requests_dispatch, status_lists, latest_seats
WITH accepted AS (
    SELECT request_id,
        CASE WHEN @digits(d.performance_id) THEN d.performance_id::BIGINT END AS performance_id,
        CASE WHEN len(statuses) = 0 THEN [0] ELSE statuses END AS wanted
    FROM task_requests_dispatch d JOIN status_lists USING (request_id)
    WHERE outcome = 'run_seats'
)
SELECT request_id, performance_id, polled_at,
    CASE WHEN polled_at IS NOT NULL
        THEN count(price) FILTER (list_contains(wanted, seat_status_id)) END AS seats_on_offer,
    min(price) FILTER (list_contains(wanted, seat_status_id)) AS lowest_price
FROM accepted LEFT JOIN latest_seats USING (performance_id)
GROUP BY request_id, performance_id, polled_at
