-- uses: seat_view_urls
SELECT m.venue_id, zone_name,
    CASE WHEN contains(mark_id, 'syos-') THEN s.seat_name
        ELSE split_part(mark_id, '-', 3) || split_part(mark_id, '-', 2) END AS seat_name,
    try_cast(cx AS DOUBLE) + CASE WHEN contains(mark_id, 'syos-') THEN 4.9 ELSE 0 END AS x,
    try_cast(cy AS DOUBLE) + CASE WHEN contains(mark_id, 'syos-') THEN 5.35 ELSE 0 END AS y
FROM seat_map_marks m
LEFT JOIN seat_view_urls s ON s.venue_id = m.venue_id
    AND seat_id = try_cast(regexp_extract(mark_id, '^syos-custom-icon-(\d{1,18})$', 1) AS BIGINT)
WHERE mark_id <> 'Text' AND regexp_full_match(cx, '-?\d{1,18}(\.\d{1,18})?')
    AND regexp_full_match(cy, '-?\d{1,18}(\.\d{1,18})?')
