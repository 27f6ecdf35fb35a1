-- uses: past_performances, document_values
SELECT venue_id, date_trunc('month', @local(starts_utc))::DATE AS month_start,
    count(*) AS performance_count, count(*) FILTER (state = 'cast') AS cast_count,
    count(*) FILTER (state = 'missing') AS known_missing_count,
    count(*) FILTER (state = 'waiting') AS waiting_count
FROM (
    SELECT *, CASE
        WHEN performance_id IN (SELECT performance_id FROM stored_casts) THEN 'cast'
        WHEN EXISTS (
            FROM document_values d
            WHERE doc_name = 'missing_casts' AND d.venue_id = p.venue_id AND value = performance_id
        ) THEN 'missing'
        ELSE 'waiting' END AS state
    FROM past_performances p
)
GROUP BY ALL
