-- uses: listed_events
SELECT venue_id, event_type, production_id, location_name, starts_utc, title,
    payload_id AS first_payload_id, fetched_at AS first_fetched_at
FROM listed_events
QUALIFY row_number() OVER (
    PARTITION BY venue_id, event_type, production_id, location_name, starts_utc
    ORDER BY fetched_at, payload_id
) = 1
