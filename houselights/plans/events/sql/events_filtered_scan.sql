SELECT 'none' AS spec_name, venue_id, production_id, performance_id, title, location_name, day_name,
    event_type
FROM stored_events
UNION ALL
SELECT 'triples', venue_id, production_id, replace(performance_id, '_', ' '),
    replace(title, '_', ' '), location_name, day_name, event_type
FROM stored_events
WHERE location_name = 'Main Stage' AND title <> 'Friends Rehearsals'
    AND performance_id IN (SELECT performance_id FROM stored_casts)
UNION ALL
SELECT 'map', venue_id, production_id, performance_id, title, location_name, day_name, event_type
FROM stored_events
WHERE day_name IN ('Saturday', 'Sunday') AND event_type = 'festival'
