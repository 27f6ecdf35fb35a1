-- uses: started_events
SELECT venue_id, performance_id, title, event_url, starts_utc,
    timezone('UTC', timezone('Europe/London', starts_local::DATE::TIMESTAMP)) + INTERVAL 1 HOUR
        AS bar_start_utc,
    timezone('UTC', timezone(
        'Europe/London', ((starts_local - INTERVAL 1 MICROSECOND)::DATE + 1)::TIMESTAMP
    )) - INTERVAL 1 HOUR AS bar_end_utc,
    strftime(starts_local, '%H:%M:%S') AS local_time,
    strftime(starts_local, '%A, %b %-d, %Y') AS date_label
FROM started_events
WHERE location_name = 'Main Stage' AND starts_utc >= TIMESTAMP '2024-10-22 12:00:00'
