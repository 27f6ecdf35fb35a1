-- uses: events_snapshot_or_source, events_with_performance_ids, document_values
WITH feeds AS (
    SELECT 'dashboard' AS feed, venue_id, performance_id, title, location_name, starts_utc
    FROM events_snapshot_or_source
    UNION ALL
    SELECT 'task', venue_id, performance_id, title, location_name, starts_utc
    FROM events_with_performance_ids
), bars AS (
    SELECT * EXCLUDE (starts_local),
        timezone('UTC', timezone('Europe/London', starts_local::DATE::TIMESTAMP)) + INTERVAL 1 HOUR
            AS bar_start_utc,
        timezone('UTC', timezone(
            'Europe/London', ((starts_local - INTERVAL 1 MICROSECOND)::DATE + 1)::TIMESTAMP
        )) - INTERVAL 1 HOUR AS bar_end_utc
    FROM (SELECT *, @local(starts_utc) AS starts_local FROM feeds)
    WHERE location_name = 'Main Stage' AND starts_utc >= TIMESTAMP '2024-10-22 12:00:00'
), titles AS (
    SELECT feed, b.venue_id, title, value AS kept_colour,
        row_number() OVER (PARTITION BY feed, b.venue_id ORDER BY min(bar_start_utc), title)::INT
            AS legend_no,
        row_number() OVER (PARTITION BY feed, b.venue_id, value IS NULL ORDER BY title) AS turn
    FROM bars b
    LEFT JOIN document_values d
        ON doc_name = 'title_colours' AND d.venue_id = b.venue_id AND key = title
    WHERE title IS NOT NULL
    GROUP BY feed, b.venue_id, title, value
), free AS (
    SELECT feed, venue_id, value,
        row_number() OVER (PARTITION BY feed, venue_id ORDER BY min(try_cast(key AS INT))) AS turn
    FROM document_values JOIN (SELECT DISTINCT feed, venue_id FROM titles) USING (venue_id)
    ANTI JOIN (SELECT *, kept_colour AS value FROM titles) USING (feed, venue_id, value)
    WHERE doc_name = 'palette' AND value IS NOT NULL
    GROUP BY feed, venue_id, value
)
SELECT feed, 'timeline' AS panel, bars.* EXCLUDE (feed), legend_no, kept_colour,
    coalesce(kept_colour, value) AS colour
FROM bars
LEFT JOIN titles USING (feed, venue_id, title)
LEFT JOIN free USING (feed, venue_id, turn)
UNION ALL BY NAME
SELECT * EXCLUDE (span)
FROM feeds
JOIN (VALUES ('day', 24), ('week', 168)) AS horizons(panel, span)
    ON starts_utc <= TIMESTAMP '2024-10-24 11:00:00' + to_hours(span)
WHERE starts_utc > TIMESTAMP '2024-10-24 11:00:00'
