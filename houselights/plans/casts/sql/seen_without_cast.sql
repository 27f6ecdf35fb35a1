-- uses: seen_events_refresh, document_values
SELECT *, EXISTS (
    FROM document_values d
    WHERE doc_name = 'missing_casts' AND d.venue_id = p.venue_id AND value = performance_id
) AS is_known_missing
FROM (
    SELECT venue_id, performance_id, min(starts_utc) AS starts_utc,
        count(DISTINCT viewer_id) AS viewer_count
    FROM seen_events_refresh ANTI JOIN stored_casts USING (performance_id)
    GROUP BY ALL
) p
