-- The lowest enabled, finite price of each zone in each poll, or null.
SELECT performance_id, polled_at, zone_id,
    min(price) FILTER (is_enabled AND isfinite(price)) AS price
FROM zone_prices GROUP BY ALL
