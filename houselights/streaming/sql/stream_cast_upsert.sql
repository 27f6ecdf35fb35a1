-- uses: payload_casts
SELECT performance_id, venue_id, role_name, artist_name, is_replacing, replaced_name, payload_id
FROM payload_casts
QUALIFY rank() OVER (PARTITION BY performance_id ORDER BY fetched_at DESC, payload_id DESC) = 1
UNION ALL
SELECT performance_id, venue_id, role_name, artist_name, is_replacing, replaced_name, NULL
FROM stored_casts ANTI JOIN payload_casts USING (performance_id)
