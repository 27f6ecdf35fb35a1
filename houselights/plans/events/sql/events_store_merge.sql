-- uses: events_with_performance_ids, started_events
WITH saved AS (
    SELECT venue_id, production_id, performance_id, event_type, title, location_name, starts_utc,
        CASE WHEN is_new_production THEN 'new_production' ELSE 'unseen' END AS origin
    FROM events_with_performance_ids e
    WHERE is_new_production OR (
        performance_id IS NOT NULL
        AND NOT EXISTS (FROM stored_events s WHERE s.performance_id = e.performance_id)
        AND NOT EXISTS (
            FROM events_with_performance_ids n
            WHERE n.is_new_production AND n.performance_id = e.performance_id
        )
    )
)
SELECT * FROM saved
UNION ALL
SELECT venue_id, production_id, performance_id, event_type, title, location_name, starts_utc,
    'stored'
FROM started_events s
WHERE NOT EXISTS (
    FROM saved n
    WHERE n.venue_id = s.venue_id AND n.location_name IS NOT DISTINCT FROM s.location_name
        AND n.title IS NOT DISTINCT FROM s.title
        AND date_trunc('second', @local(n.starts_utc)) = date_trunc('second', s.starts_local)
)
