-- uses: started_events, production_partition_keys
WITH event_side AS (
    SELECT venue_id, performance_id, count(*) AS events, bool_and(EXISTS (
        FROM production_partition_keys k
        WHERE k.venue_id = e.venue_id AND k.performance_id = e.performance_id
            AND k.production_id = e.production_id AND k.title = e.title
            AND k.local_date = e.starts_local::DATE
            AND k.local_time = strftime(e.starts_local, '%H:%M:%S')
    )) AS is_backed
    FROM started_events e GROUP BY venue_id, performance_id
), production_side AS (
    SELECT venue_id, performance_id, count(*) AS productions
    FROM production_partition_keys GROUP BY ALL
)
SELECT venue_id, performance_id, coalesce(events, 0) AS event_rows,
    coalesce(productions, 0) AS production_rows,
    CASE WHEN productions IS NULL THEN 'events_only' WHEN events IS NULL THEN 'productions_only'
        WHEN is_backed THEN 'agree' ELSE 'differ' END AS finding
FROM event_side FULL JOIN production_side USING (venue_id, performance_id)
WHERE performance_id IS NOT NULL
