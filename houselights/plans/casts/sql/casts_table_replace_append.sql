SELECT performance_id, venue_id, role_name, artist_name, replaced_name, season_id
FROM stored_casts WHERE is_replacing AND role_name <> 'Conductor'
