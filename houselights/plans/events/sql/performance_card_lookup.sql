-- uses: started_events
SELECT request_id, performance_id IS NOT NULL AS is_found, title,
    strftime(starts_local, '%A, %B %-d, %Y') AS date_label,
    strftime(starts_local, '%H:%M') AS time_label,
    'https://tickets.example/checkout/' || performance_id AS booking_url,
    'https://tickets.example/seatmap?performanceId=' || performance_id AS seat_map_url
FROM task_requests LEFT JOIN started_events ON performance_id = performance_ref
WHERE task_name = 'seats' AND @digits(performance_ref)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY starts_utc, title) = 1
