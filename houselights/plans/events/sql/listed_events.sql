-- The events of every readable calendar, each once per payload.
-- uses: readable_payloads, payload_entries, included_entries
WITH live AS (
    SELECT payload_id, entry_no, @text(entry, '$.type') AS event_type, @text(entry, '$.id') AS id,
        @text(entry, '$.attributes.title') AS title, @text(entry, '$.attributes.slug') AS slug,
        json_extract(entry, '$.attributes.performances[*]') AS performances,
        json_extract(entry, '$.relationships.locations.data[*]') AS locations
    FROM payload_entries
    WHERE payload_type = 'events' AND @boolean(entry, '$.attributes.isCancelled') IS NOT TRUE
), dated AS (
    SELECT * EXCLUDE (performances), generate_subscripts(performances, 1) AS performance_no,
        unnest(performances) AS performance
    FROM live WHERE @digits(id)
), located AS (
    SELECT *, try_cast(id AS BIGINT) AS production_id,
        @text(performance, '$.date') AS date_text, @instant(date_text) AS starts_utc,
        @text(performance, '$.performanceType') AS performance_type,
        unnest(CASE WHEN len(locations) > 0 THEN locations ELSE [NULL] END) AS location
    FROM dated
), places AS (
    SELECT payload_id, id AS location_id, first(title ORDER BY entry_no) AS location_name
    FROM included_entries WHERE type = 'locations' GROUP BY ALL
)
SELECT payload_id, fetched_at, venue_id, event_type, production_id, location_name, starts_utc,
    title, slug, performance_type
FROM (SELECT *, @text(location, '$.id') AS location_id FROM located)
JOIN readable_payloads USING (payload_id)
LEFT JOIN places USING (payload_id, location_id)
WHERE starts_utc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY payload_id, event_type, production_id, location_name, starts_utc
    ORDER BY entry_no, performance_no
) = 1
