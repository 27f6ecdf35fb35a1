-- One row per entry of a readable payload.
-- uses: readable_payloads
SELECT payload_id, payload_type, generate_subscripts(entries, 1) AS entry_no,
    unnest(entries) AS entry
FROM readable_payloads
