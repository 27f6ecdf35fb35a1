-- uses: readable_payloads, events_with_performance_ids, productions_refresh, events_store_merge
-- uses: document_values, cast_payload_normalise
WITH public AS (
    SELECT * FROM events_with_performance_ids
    WHERE location_name = 'Main Stage' AND title IS DISTINCT FROM 'Friends Rehearsals'
), due AS (
    SELECT performance_id FROM public p
    ANTI JOIN stored_casts USING (performance_id)
    ANTI JOIN document_values d
        ON doc_name = 'missing_casts' AND d.venue_id = p.venue_id AND value = performance_id
    WHERE starts_utc < TIMESTAMP '2024-10-22 12:00:00'
), casts AS (
    SELECT performance_id, venue_id FROM stored_casts
    UNION ALL
    SELECT performance_id, venue_id FROM cast_payload_normalise SEMI JOIN due USING (performance_id)
), bookable AS (
    SELECT *, strftime(@local(starts_utc), '%Y-%m-%d %H:%M') AS seen_minute
    FROM events_store_merge
    WHERE location_name = 'Main Stage' AND starts_utc IS NOT NULL AND performance_id IS NOT NULL
), seen AS (
    SELECT DISTINCT viewer_id, venue_id, performance_id, title, starts_utc
    FROM (
        SELECT viewer_id, venue_id, max(performance_id) AS performance_id
        FROM seen_times JOIN bookable USING (venue_id, seen_minute)
        GROUP BY viewer_id, venue_id, seen_minute
    ) JOIN bookable USING (venue_id, performance_id)
    WHERE title <> 'Friends Rehearsals'
)
SELECT venue AS venue_id,
    (SELECT count(*) FROM events_with_performance_ids WHERE venue_id = venue) AS snapshot_rows,
    (SELECT count(*) FROM productions_refresh WHERE venue_id = venue) AS production_rows,
    (SELECT count(*) FROM events_store_merge WHERE venue_id = venue) AS event_rows,
    (
        SELECT least(10, count(DISTINCT performance_id)) FROM public
        WHERE venue_id = venue AND starts_utc > TIMESTAMP '2024-10-24 11:00:00'
    ) AS soonest_rows,
    (
        SELECT count(DISTINCT title) FROM events_with_performance_ids
        WHERE venue_id = venue AND location_name = 'Main Stage'
            AND starts_utc >= TIMESTAMP '2024-10-22 12:00:00'
    ) AS title_rows,
    (SELECT count(*) FROM casts WHERE venue_id = venue) AS cast_rows,
    (SELECT count(*) FROM seen WHERE venue_id = venue) AS seen_event_rows,
    (SELECT count(*) FROM seen JOIN casts USING (performance_id) WHERE seen.venue_id = venue)
        AS seen_cast_rows
FROM (SELECT DISTINCT venue_id AS venue FROM readable_payloads WHERE payload_type = 'events')
