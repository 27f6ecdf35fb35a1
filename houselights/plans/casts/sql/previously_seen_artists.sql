-- uses: opened_casts, seen_casts_refresh
SELECT DISTINCT viewer_id, o.performance_id, artist_name, s.performance_id AS seen_performance_id,
    title AS seen_title, starts_utc AS seen_starts_utc, s.role_name AS seen_role,
    is_replacing AS seen_replacing
FROM opened_casts o JOIN seen_casts_refresh s USING (viewer_id, artist_name)
WHERE artist_name NOT IN ('House Orchestra', 'House Chorus')
