-- uses: events_normalise, production_activities
SELECT venue_id,
    row_number() OVER (PARTITION BY venue_id ORDER BY starts_utc, event_url)::INT - 1
        AS position_no,
    event_url,
    (
        SELECT performance_id FROM production_activities a
        WHERE page_url = event_url AND a.starts_utc >= TIMESTAMP '2024-10-24 13:00:00'
        ORDER BY a.starts_utc, performance_id LIMIT 1
    ) AS performance_id
FROM events_normalise
WHERE location_name = 'Main Stage' AND starts_utc >= TIMESTAMP '2024-10-24 11:00:00'
QUALIFY position_no < 10
