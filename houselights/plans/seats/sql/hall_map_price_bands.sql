-- uses: latest_seats, price_band_legend
SELECT performance_id, seat_id, section_id, polled_at, seat_name, x, y,
    CASE WHEN on_offer THEN price_label ELSE 'Not available' END AS price_label,
    CASE WHEN on_offer THEN colour_no ELSE 0 END AS colour_no,
    CASE WHEN on_offer THEN 'circle-open' ELSE 'circle' END AS symbol
FROM (
    SELECT *, seat_status_id IN (0, 4) AND price IS NOT NULL AS on_offer,
        '£' || trunc(price)::HUGEINT AS price_label
    FROM latest_seats
)
LEFT JOIN price_band_legend USING (performance_id, polled_at, price_label)
