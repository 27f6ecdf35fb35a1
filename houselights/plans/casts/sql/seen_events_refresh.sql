-- uses: started_events
WITH bookable AS (
    SELECT *, strftime(starts_local, '%Y-%m-%d %H:%M') AS seen_minute
    FROM started_events
    WHERE location_name = 'Main Stage' AND starts_utc IS NOT NULL AND performance_id IS NOT NULL
), winners AS (
    SELECT viewer_id, venue_id, max(performance_id) AS performance_id
    FROM seen_times JOIN bookable USING (venue_id, seen_minute)
    GROUP BY viewer_id, venue_id, seen_minute
)
SELECT DISTINCT viewer_id, venue_id, performance_id, title, starts_utc
FROM winners JOIN bookable USING (venue_id, performance_id)
WHERE title <> 'Friends Rehearsals'
