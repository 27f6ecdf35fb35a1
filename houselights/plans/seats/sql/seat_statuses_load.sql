-- uses: readable_payloads, payload_entries
WITH newest AS (
    SELECT venue_id, last(payload_id ORDER BY fetched_at, payload_id) AS payload_id
    FROM readable_payloads WHERE payload_type = 'seat_statuses' GROUP BY venue_id
)
SELECT venue_id, @integer(entry, '$.Id') AS seat_status_id,
    @text(entry, '$.StatusCode') AS status_code,
    seat_status_id || ' (' || coalesce(status_code, 'None') || ')' AS status_label
FROM newest JOIN payload_entries USING (payload_id)
WHERE seat_status_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venue_id, seat_status_id ORDER BY entry_no) = 1
