-- The cast rows of every readable cast payload.
-- uses: readable_payloads, included_entries
WITH members AS (
    SELECT payload_id, coalesce(id, '') AS id, role, @trim(name) AS name
    FROM included_entries WHERE type = 'accountCast'
), roles AS (
    SELECT payload_id, role AS role_name, name AS artist_name, false AS is_replacing,
        NULL AS replaced_name
    FROM members WHERE NOT contains(id, 'replaced') AND NOT contains(id, '-replacement')
    UNION ALL
    SELECT r.payload_id, r.role, s.name, true, r.name
    FROM members r
    LEFT JOIN members s ON s.payload_id = r.payload_id AND contains(s.id, '-replacement')
        AND replace(s.role, 'R ', '') IS NOT DISTINCT FROM r.role
    WHERE contains(r.id, 'replaced')
), slugs AS (
    SELECT payload_id, first(slug ORDER BY entry_no) AS slug
    FROM included_entries WHERE type = 'accountEvent' GROUP BY ALL
)
SELECT payload_id, fetched_at, performance_id::VARCHAR AS performance_id, venue_id, role_name,
    artist_name, is_replacing, replaced_name, slug
FROM readable_payloads JOIN roles USING (payload_id) LEFT JOIN slugs USING (payload_id)
WHERE payload_type = 'cast' AND performance_id IS NOT NULL AND len(entries) > 0
