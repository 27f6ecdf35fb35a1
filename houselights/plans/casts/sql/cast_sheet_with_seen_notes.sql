-- uses: opened_casts, seen_casts_refresh, seen_history_notes
SELECT o.*,
    EXISTS (
        FROM seen_casts_refresh s
        WHERE s.viewer_id = o.viewer_id AND s.artist_name = o.artist_name
            AND s.artist_name NOT IN ('House Orchestra', 'House Chorus')
    ) AS is_seen,
    seen_note
FROM opened_casts o LEFT JOIN seen_history_notes USING (viewer_id, artist_name)
