-- uses: new_events, production_partition_keys
SELECT venue_id, title,
    CASE WHEN bool_or(is_stored IS NULL) THEN 'new_production' ELSE 'new_performances' END
        AS title_class,
    count(DISTINCT (production_id, local_date, local_time)) AS new_slots,
    min(starts_utc) AS first_starts_utc
FROM new_events
LEFT JOIN (
    SELECT DISTINCT venue_id, production_id, true AS is_stored FROM production_partition_keys
)
    USING (venue_id, production_id)
GROUP BY ALL
