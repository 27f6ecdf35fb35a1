-- uses: latest_seats
SELECT CASE WHEN grouping(venue_id) = 1 THEN 'all' WHEN grouping(zone_general) = 1 THEN 'venue'
        ELSE 'zone' END AS grain,
    venue_id, zone_general, count(DISTINCT performance_id) AS performance_count,
    count(*) AS seat_count, count(*) FILTER (is_available) AS available_count,
    1 - available_count / seat_count AS taken_share,
    coalesce(sum(price) FILTER (is_available), 0) AS unsold_value
FROM latest_seats GROUP BY ROLLUP (venue_id, zone_general) HAVING count(*) > 0
