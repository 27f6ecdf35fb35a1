-- uses: readable_payloads
WITH judged AS (
    SELECT p.*, len(r.entries)::INT AS entries,
        CASE
            WHEN p.payload_type NOT IN
                ('events', 'cast', 'seats', 'prices', 'zone_ids', 'price_types', 'seat_statuses')
                THEN 'unknown_type'
            WHEN body IS NULL OR @trim(body) = '' THEN 'empty'
            WHEN NOT json_valid(body) THEN 'not_json'
            WHEN r.payload_id IS NULL THEN 'wrong_shape'
            WHEN p.payload_type = 'prices' AND len(r.entries) = 0 THEN 'no_prices'
            ELSE 'ok'
        END AS verdict
    FROM api_payloads p LEFT JOIN readable_payloads r ON p.payload_id = r.payload_id
)
SELECT payload_id, payload_type, verdict,
    CASE WHEN verdict IN ('ok', 'no_prices') THEN entries END AS entry_count,
    payload_id > min(payload_id)
        OVER (PARTITION BY venue_id, payload_type, performance_id, fetched_at, body) AS is_repeat
FROM judged
