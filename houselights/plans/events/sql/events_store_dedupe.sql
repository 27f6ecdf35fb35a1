-- uses: started_events
SELECT venue_id, event_type, production_id, location_name, starts_utc,
    first(performance_id ORDER BY performance_id, title) AS performance_id,
    first(title ORDER BY performance_id, title) AS title, count(*) AS copies
FROM started_events WHERE starts_utc IS NOT NULL GROUP BY ALL
