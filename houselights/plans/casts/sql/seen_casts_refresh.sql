-- uses: seen_events_refresh
SELECT s.*, role_name, artist_name, is_replacing, replaced_name
FROM seen_events_refresh s JOIN stored_casts USING (performance_id)
