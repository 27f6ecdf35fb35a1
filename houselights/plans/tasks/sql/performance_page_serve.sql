-- uses: task_requests_dispatch, events_snapshot_or_source, cast_payload_normalise
-- uses: seen_casts_refresh, seen_history_notes
WITH opened AS (
    SELECT DISTINCT viewer_id, performance_id
    FROM task_requests_dispatch JOIN task_requests USING (request_id) WHERE outcome = 'run_seats'
), headings AS (
    SELECT * FROM events_snapshot_or_source
    QUALIFY row_number() OVER (PARTITION BY performance_id ORDER BY starts_utc, title, venue_id) = 1
), links AS (
    SELECT venue_id, title, performance_id,
        lag(performance_id) OVER run AS previous_id, lead(performance_id) OVER run AS next_id
    FROM events_snapshot_or_source
    WHERE title IS NOT NULL AND performance_id IS NOT NULL
        AND starts_utc >= TIMESTAMP '2024-10-22 12:00:00'
    GROUP BY venue_id, title, performance_id
    WINDOW run AS (PARTITION BY venue_id, title ORDER BY min(@local(starts_utc)), performance_id)
), roles AS (
    SELECT DISTINCT performance_id, role_name, artist_name, true AS has_cast
    FROM cast_payload_normalise
), seen AS (
    SELECT DISTINCT viewer_id, artist_name, true AS is_seen FROM seen_casts_refresh
    WHERE artist_name NOT IN ('House Orchestra', 'House Chorus')
)
SELECT viewer_id, performance_id, role_name, artist_name, title, starts_utc, previous_id, next_id,
    has_cast IS TRUE AS has_cast, is_seen IS TRUE AS is_seen, seen_note
FROM opened
JOIN headings USING (performance_id)
LEFT JOIN links USING (venue_id, title, performance_id)
LEFT JOIN roles USING (performance_id)
LEFT JOIN seen USING (viewer_id, artist_name)
LEFT JOIN seen_history_notes USING (viewer_id, artist_name)
