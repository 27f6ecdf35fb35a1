-- uses: document_values, soonest_ids_from_pages
WITH stored AS (
    SELECT venue_id, value AS performance_id, 'stored' AS origin,
        row_number() OVER (PARTITION BY venue_id ORDER BY try_cast(key AS BIGINT), key) AS place
    FROM document_values WHERE doc_name = 'soonest' AND value IS NOT NULL AND @digits(key)
), lists AS (
    SELECT * FROM stored
    UNION ALL
    SELECT venue_id, performance_id, 'pages',
        row_number() OVER (PARTITION BY venue_id ORDER BY position_no)
    FROM soonest_ids_from_pages ANTI JOIN stored USING (venue_id) WHERE performance_id IS NOT NULL
)
SELECT request_id, place::INT - 1 AS position_no, performance_id, origin
FROM task_requests JOIN lists USING (venue_id)
WHERE place <= CASE WHEN performance_ref = 'soonest' THEN 1
    WHEN regexp_full_match(performance_ref, 'soonest_\d{1,18}') THEN performance_ref[9:]::BIGINT END
