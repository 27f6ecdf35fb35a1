-- uses: started_events
SELECT *, lag(performance_id) OVER run AS previous_id, lead(performance_id) OVER run AS next_id,
    strftime(starts_local, '%a %B %-d, %-I:%M%p') AS date_label
FROM (
    SELECT venue_id, title, performance_id, min(starts_local) AS starts_local
    FROM started_events
    WHERE title IS NOT NULL AND performance_id IS NOT NULL
        AND starts_utc >= TIMESTAMP '2024-10-22 12:00:00'
    GROUP BY ALL
)
WINDOW run AS (PARTITION BY venue_id, title ORDER BY starts_local, performance_id)
