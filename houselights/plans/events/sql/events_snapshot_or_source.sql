-- uses: snapshot_cells, events_with_performance_ids
WITH served AS (
    SELECT venue_id,
        max(@integer(value, '$')) FILTER (name = 'productionId') AS production_id,
        max(@id(value, '$')) FILTER (name = 'performanceId') AS performance_id,
        max(@text(value, '$')) FILTER (name = 'title') AS title,
        max(@text(value, '$')) FILTER (name = 'location') AS location_name,
        max(@text(value, '$')) FILTER (name = 'url') AS event_url,
        epoch_ms(max(@integer(value, '$')) FILTER (name = 'timestamp')) AS starts_utc
    FROM snapshot_cells WHERE doc_name = 'events_snapshot' GROUP BY venue_id, row_key
)
SELECT *, 'snapshot' AS origin FROM served
UNION ALL
SELECT venue_id, production_id, performance_id, title, location_name, event_url, starts_utc,
    'payload'
FROM events_with_performance_ids ANTI JOIN served USING (venue_id)
