-- uses: new_events, production_activities, production_partition_keys
WITH leads AS (
    SELECT * FROM new_events
    QUALIFY row_number() OVER (
        PARTITION BY venue_id, event_url
        ORDER BY starts_utc, production_id, event_type, location_name
    ) = 1
), both_sides AS (
    SELECT venue_id, title, production_id, starts_local::DATE AS local_date,
        strftime(starts_local, '%H:%M:%S') AS local_time, performance_id, true AS is_fresh
    FROM leads JOIN production_activities ON event_url = page_url
    UNION ALL
    SELECT venue_id, title, production_id, local_date, local_time, performance_id, false
    FROM production_partition_keys
)
SELECT * EXCLUDE (is_fresh),
    CASE WHEN bool_and(is_fresh) THEN 'inserted' WHEN bool_or(is_fresh) THEN 'replaced' ELSE 'kept'
    END AS change_kind
FROM both_sides GROUP BY ALL
