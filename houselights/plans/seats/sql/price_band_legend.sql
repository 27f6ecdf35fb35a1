SELECT performance_id, polled_at, '£' || trunc(price)::HUGEINT AS price_label,
    min(price) AS min_price, max(price) AS max_price, max(place) FILTER (place <= 18) AS colour_no
FROM (
    SELECT *,
        dense_rank() OVER (PARTITION BY performance_id, polled_at ORDER BY price DESC)::INT AS place
    FROM zone_prices WHERE is_enabled AND isfinite(price)
)
GROUP BY ALL
