-- uses: named_zones, seat_positions_load, seat_statuses_load
WITH zoned AS MATERIALIZED (
    SELECT s.*, seat_row || seat_number AS seat_name, zone_name, zone_general,
        CASE WHEN is_enabled AND isfinite(price) THEN price END AS offer
    FROM seat_polls s
    JOIN zone_prices USING (performance_id, polled_at, zone_id)
    JOIN named_zones USING (performance_id, polled_at, zone_id)
    WHERE zone_rank IS NOT NULL
), chosen AS (
    SELECT * FROM zoned
    JOIN (SELECT * RENAME (zone_name AS zone_general) FROM seat_positions_load)
        USING (venue_id, seat_name, zone_general)
    QUALIFY row_number() OVER (
        PARTITION BY performance_id, polled_at, seat_id, section_id ORDER BY offer, zone_name, x, y
    ) = 1
)
SELECT performance_id, polled_at, seat_id, section_id, venue_id, seat_name, zone_name, zone_general,
    x, y, offer AS price, seat_status_id,
    CASE WHEN seat_status_id = 0 AND offer IS NULL THEN 'Not enabled' ELSE status_label END
        AS status_label,
    coalesce(seat_status_id = 0, false) AS is_available
FROM chosen LEFT JOIN seat_statuses_load USING (venue_id, seat_status_id)
