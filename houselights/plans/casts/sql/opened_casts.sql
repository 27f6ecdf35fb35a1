-- The roles and artists of the performances that each viewer opened.
-- uses: cast_payload_normalise
SELECT DISTINCT viewer_id, performance_id, role_name, artist_name
FROM task_requests JOIN cast_payload_normalise ON performance_ref = performance_id
WHERE task_name = 'seats' AND viewer_id IS NOT NULL
