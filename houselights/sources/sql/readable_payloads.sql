-- The payloads that have the outer shape of their type, with their entries as lists.
WITH parsed AS (
    SELECT *, @json(body) AS document, payload_type IN ('events', 'cast') AS is_object
    FROM api_payloads
)
SELECT payload_id, venue_id, payload_type, performance_id, fetched_at,
    CASE WHEN is_object THEN json_extract(document, '$.data[*]')
        ELSE json_extract(document, '$[*]') END AS entries,
    json_extract(document, '$.included[*]') AS included
FROM parsed
WHERE CASE WHEN is_object
    THEN json_type(document, '$.data') = 'ARRAY' AND json_type(document, '$.included') = 'ARRAY'
    ELSE json_type(document) = 'ARRAY' END
