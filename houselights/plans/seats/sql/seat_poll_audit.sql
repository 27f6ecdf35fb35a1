-- uses: distinct_seats, lowest_offers, named_zones, seats_task_run
WITH fates AS (
    SELECT performance_id, polled_at,
        CASE WHEN o.zone_id IS NULL THEN 'no_price' WHEN z.zone_id IS NULL THEN 'no_zone'
            WHEN known = 0 THEN 'unknown_zone' WHEN k.seat_id IS NULL THEN 'no_position'
            ELSE 'kept' END AS fate
    FROM distinct_seats
    LEFT JOIN lowest_offers o USING (performance_id, polled_at, zone_id)
    LEFT JOIN (
        SELECT performance_id, polled_at, zone_id, count(zone_rank) AS known
        FROM named_zones GROUP BY ALL
    ) z USING (performance_id, polled_at, zone_id)
    LEFT JOIN seats_task_run k USING (performance_id, polled_at, seat_id, section_id)
)
SELECT performance_id, polled_at, count(*) AS seat_count,
    count(*) FILTER (fate = 'no_price') AS no_price, count(*) FILTER (fate = 'no_zone') AS no_zone,
    count(*) FILTER (fate = 'unknown_zone') AS unknown_zone,
    count(*) FILTER (fate = 'no_position') AS no_position, count(*) FILTER (fate = 'kept') AS kept
FROM fates GROUP BY ALL
