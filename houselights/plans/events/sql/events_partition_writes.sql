SELECT venue_id, location_name,
    CASE WHEN location_name = 'Main Stage' AND count(performance_id) > 0
        THEN count(performance_id) ELSE count(*) END AS row_count,
    count(DISTINCT performance_id) AS performance_count
FROM stored_events WHERE location_name <> '' GROUP BY venue_id, location_name
