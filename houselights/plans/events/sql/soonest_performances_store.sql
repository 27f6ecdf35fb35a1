-- uses: started_events
WITH coming AS (
    SELECT venue_id, performance_id, min(starts_utc) AS starts_utc
    FROM started_events
    WHERE location_name = 'Main Stage' AND title IS DISTINCT FROM 'Friends Rehearsals'
        AND performance_id IS NOT NULL AND starts_utc > TIMESTAMP '2024-10-24 11:00:00'
    GROUP BY ALL
)
SELECT venue_id,
    row_number() OVER (PARTITION BY venue_id ORDER BY starts_utc, performance_id)::INT - 1
        AS position_no,
    performance_id, starts_utc
FROM coming QUALIFY position_no < 10
