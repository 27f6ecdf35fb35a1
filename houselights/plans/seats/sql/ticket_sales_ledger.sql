WITH steps AS (
    SELECT *, seat_status_id IN (0, 4) AS is_available,
        lag(seat_status_id IN (0, 4)) OVER seat AS was_available,
        lag(polled_at) OVER seat AS previous_at, lag(zone_id) OVER seat AS previous_zone
    FROM (SELECT DISTINCT * FROM seat_polls WHERE seat_status_id IS NOT NULL)
    WINDOW seat AS (PARTITION BY performance_id, seat_id, section_id ORDER BY polled_at)
), moves AS (
    SELECT performance_id, @local(polled_at)::DATE AS sale_date, was_available AS is_sale,
        if(was_available, previous_at, polled_at) AS offered_at,
        if(was_available, previous_zone, zone_id) AS zone_id
    FROM steps WHERE is_available != was_available
), offers AS (
    SELECT performance_id, polled_at AS offered_at, zone_id, min(price) AS price
    FROM zone_prices WHERE is_enabled AND isfinite(price) GROUP BY ALL
), days AS (
    SELECT performance_id, sale_date, count(*) FILTER (is_sale) AS sold_count,
        count(*) FILTER (NOT is_sale) AS returned_count,
        count(is_sale) FILTER (price IS NULL) AS unpriced_count,
        coalesce(sum(price) FILTER (is_sale), 0) AS sold_value,
        coalesce(sum(price) FILTER (NOT is_sale), 0) AS returned_value
    FROM (SELECT DISTINCT performance_id, @local(polled_at)::DATE AS sale_date FROM seat_polls)
    LEFT JOIN moves USING (performance_id, sale_date)
    LEFT JOIN offers USING (performance_id, offered_at, zone_id)
    GROUP BY performance_id, sale_date
)
SELECT *,
    sum(sold_count - returned_count) OVER (PARTITION BY performance_id ORDER BY sale_date)::BIGINT
        AS net_sold_to_date
FROM days
