SELECT venue_id, zone_name AS label_text, cx::DOUBLE AS x, cy::DOUBLE AS y, y - 1.5 AS plot_y
FROM seat_map_marks
WHERE mark_id = 'Text' AND regexp_full_match(cx, '-?\d{1,18}(\.\d{1,18})?')
    AND regexp_full_match(cy, '-?\d{1,18}(\.\d{1,18})?')
