-- uses: distinct_seats, lowest_offers
SELECT performance_id, polled_at, count(*) AS bookable_count, min(price) AS min_price,
    max(price) AS max_price
FROM distinct_seats JOIN lowest_offers USING (performance_id, polled_at, zone_id)
WHERE seat_status_id = 0 AND price IS NOT NULL
GROUP BY ALL
