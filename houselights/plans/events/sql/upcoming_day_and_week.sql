-- uses: started_events
SELECT horizon, venue_id, performance_id, title, location_name, starts_utc, starts_local
FROM started_events
JOIN (VALUES ('day', 24), ('week', 168)) AS horizons(horizon, span)
    ON starts_utc <= TIMESTAMP '2024-10-24 11:00:00' + to_hours(span)
WHERE starts_utc > TIMESTAMP '2024-10-24 11:00:00'
