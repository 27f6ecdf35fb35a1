-- uses: soonest_ids_resolve
SELECT request_id, venue_id,
    CASE WHEN task_name = 'events' THEN 'run_events'
        WHEN task_name IS NULL OR task_name <> 'seats' THEN 'unknown_task'
        WHEN @digits(performance_ref) THEN 'run_seats'
        WHEN starts_with(performance_ref, '[') THEN 'list_refused'
        WHEN len(ids) = 1 THEN 'run_seats'
        WHEN len(ids) > 1 THEN 'list_refused'
        ELSE 'bad_reference' END AS outcome,
    CASE WHEN outcome <> 'run_seats' THEN NULL
        WHEN @digits(performance_ref) THEN performance_ref::BIGINT::VARCHAR
        ELSE ids[1] END AS performance_id
FROM task_requests
LEFT JOIN (SELECT request_id, list(performance_id) AS ids FROM soonest_ids_resolve GROUP BY ALL)
    USING (request_id)
