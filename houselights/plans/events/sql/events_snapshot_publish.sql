-- uses: started_events
SELECT venue_id, location_name, starts_local::DATE AS local_date,
    strftime(starts_local, '%H:%M:%S') AS local_time, title, performance_id, production_id,
    date_trunc('millisecond', starts_utc) AS starts_utc, event_url
FROM started_events
