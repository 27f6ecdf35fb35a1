-- uses: readable_payloads, payload_casts
SELECT * EXCLUDE (payload_id, fetched_at) FROM payload_casts
WHERE payload_id IN (
    SELECT last(payload_id ORDER BY fetched_at, payload_id)
    FROM readable_payloads WHERE payload_type = 'cast' GROUP BY performance_id
)
