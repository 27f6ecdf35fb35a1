-- uses: task_requests_dispatch, status_lists, seats_task_run, price_band_legend, stage_box
-- uses: production_partition_keys
WITH calls AS (
    SELECT request_id, requested_at, p.performance_id, max(polled_at) AS polled_at
    FROM task_requests_dispatch d
    JOIN task_requests USING (request_id)
    JOIN (SELECT DISTINCT performance_id, polled_at FROM seat_polls) p
        ON p.performance_id::VARCHAR = d.performance_id AND polled_at <= requested_at
    GROUP BY ALL
), last_calls AS (
    SELECT * FROM calls SEMI JOIN seats_task_run USING (performance_id, polled_at)
    QUALIFY row_number() OVER (
        PARTITION BY performance_id ORDER BY requested_at DESC, request_id DESC
    ) = 1
), details AS (
    SELECT try_cast(performance_id AS BIGINT) AS number, title, local_date, local_time
    FROM production_partition_keys WHERE @digits(performance_id)
    QUALIFY row_number() OVER (
        PARTITION BY number ORDER BY local_date, local_time, performance_id, title
    ) = 1
), seats AS (
    SELECT *, '£' || trunc(price)::HUGEINT AS price_label,
        price IS NOT NULL
            AND list_contains(if(len(statuses) = 0, [0], statuses), seat_status_id) AS on_offer
    FROM seats_task_run
    JOIN last_calls USING (performance_id, polled_at)
    JOIN (SELECT request_id, statuses FROM status_lists) USING (request_id)
)
SELECT performance_id, seat_id, section_id, request_id, polled_at, title, local_date, local_time,
    seat_name, zone_name, status_label, x, y,
    CASE WHEN on_offer THEN price_label ELSE 'Not available' END AS price_label,
    CASE WHEN on_offer THEN colour_no ELSE 0 END AS colour_no,
    middle_x AS stage_x, label_y AS stage_y
FROM seats
LEFT JOIN price_band_legend USING (performance_id, polled_at, price_label)
LEFT JOIN stage_box USING (performance_id, polled_at)
LEFT JOIN details ON number = performance_id
