-- The public performances on the main stage that began over two days ago.
-- uses: started_events
SELECT venue_id, performance_id, min(starts_utc) AS starts_utc
FROM started_events
WHERE performance_id IS NOT NULL AND location_name = 'Main Stage'
    AND title IS DISTINCT FROM 'Friends Rehearsals' AND starts_utc < TIMESTAMP '2024-10-22 12:00:00'
GROUP BY ALL
