-- uses: readable_payloads, listed_events
SELECT * EXCLUDE (payload_id, fetched_at), @local(starts_utc)::DATE AS local_date,
    strftime(@local(starts_utc), '%H:%M:%S') AS local_time, dayname(@local(starts_utc)) AS day_name,
    'https://tickets.example/tickets-and-events/' || slug || '-dates' AS event_url
FROM listed_events
WHERE payload_id IN (
    SELECT last(payload_id ORDER BY fetched_at, payload_id)
    FROM readable_payloads WHERE payload_type = 'events' GROUP BY venue_id
)
