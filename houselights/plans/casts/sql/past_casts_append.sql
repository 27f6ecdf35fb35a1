-- uses: past_performances, document_values, cast_payload_normalise
WITH due AS (
    SELECT performance_id FROM past_performances p
    ANTI JOIN stored_casts USING (performance_id)
    ANTI JOIN document_values d
        ON doc_name = 'missing_casts' AND d.venue_id = p.venue_id AND value = performance_id
)
SELECT performance_id, venue_id, role_name, @trim(artist_name) AS artist_name, is_replacing,
    replaced_name, slug, false AS is_new
FROM stored_casts
UNION ALL
SELECT *, true FROM cast_payload_normalise SEMI JOIN due USING (performance_id)
