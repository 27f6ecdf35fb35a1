-- uses: events_normalise, productions_refresh, production_partition_keys
SELECT e.venue_id, event_type, e.production_id, location_name, starts_utc, p.performance_id,
    e.title, event_url,
    NOT EXISTS (
        FROM production_partition_keys k
        WHERE k.venue_id = e.venue_id AND k.production_id = e.production_id
    ) AS is_new_production
FROM events_normalise e
LEFT JOIN productions_refresh p
    ON e.venue_id = p.venue_id AND e.production_id = p.production_id
    AND e.title IS NOT DISTINCT FROM p.title
    AND e.local_date = p.local_date AND e.local_time = p.local_time
