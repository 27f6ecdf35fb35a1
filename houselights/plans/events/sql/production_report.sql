-- uses: started_events, appearances, seen_events_refresh, task_requests_dispatch
WITH titles AS (
    SELECT venue_id, production_id, title FROM stored_events WHERE title IS NOT NULL
    GROUP BY venue_id, production_id, title
    QUALIFY row_number() OVER (
        PARTITION BY venue_id, production_id ORDER BY count(*) DESC, title
    ) = 1
), runs AS (
    SELECT venue_id, production_id, min(starts_utc) AS first_starts_utc,
        max(starts_utc) AS last_starts_utc
    FROM started_events GROUP BY ALL
), facts AS (
    SELECT performance_id, artist_name FROM appearances
    UNION ALL BY NAME SELECT performance_id, is_replacing FROM stored_casts
    UNION ALL BY NAME SELECT performance_id, viewer_id FROM seen_events_refresh
    UNION ALL BY NAME SELECT performance_id, request_id FROM task_requests_dispatch
    UNION ALL BY NAME (
        SELECT DISTINCT performance_id::VARCHAR AS performance_id, seat_id, section_id,
            seat_status_id
        FROM seat_polls QUALIFY polled_at = max(polled_at) OVER (PARTITION BY performance_id)
    )
)
SELECT venue_id, production_id, title, first_starts_utc, last_starts_utc,
    count(DISTINCT performance_id) AS performance_count,
    count(DISTINCT artist_name) AS artist_count,
    count(DISTINCT performance_id) FILTER (is_replacing) AS stand_in_count,
    count(DISTINCT viewer_id) AS viewer_count, count(request_id) AS request_count,
    count(seat_id) AS seat_count, count(*) FILTER (seat_status_id = 0) AS free_count
FROM (SELECT DISTINCT venue_id, production_id, performance_id FROM stored_events)
JOIN runs USING (venue_id, production_id)
LEFT JOIN titles USING (venue_id, production_id)
LEFT JOIN facts USING (performance_id)
GROUP BY ALL
