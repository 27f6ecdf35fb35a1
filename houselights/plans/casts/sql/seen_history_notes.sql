-- The months are thinned one after the other, by a fold over each list of them.
-- uses: seen_casts_refresh
WITH months AS (
    SELECT viewer_id, artist_name, title,
        CASE WHEN length(role_name) > 20 THEN role_name[:20] || '...' ELSE role_name END AS role,
        year(@local(starts_utc)) * 12 + month(@local(starts_utc)) AS month_no,
        strftime(@local(starts_utc), '%Y/%m') AS label, max(starts_utc) AS latest
    FROM seen_casts_refresh
    WHERE role_name IS NOT NULL AND artist_name NOT IN ('House Orchestra', 'House Chorus')
    GROUP BY ALL
), thinned AS (
    SELECT viewer_id, artist_name, title, role, unnest(list_reduce(
        list([month_no] ORDER BY month_no DESC),
        lambda kept, older: CASE WHEN older[1] = kept[-1] - 1 THEN kept ELSE kept || older END
    )) AS month_no
    FROM months GROUP BY viewer_id, artist_name, title, role
), lines AS (
    SELECT viewer_id, artist_name, title || ' (' || role || ') (' || label || ')' AS line,
        max(latest) AS latest
    FROM months JOIN thinned USING (viewer_id, artist_name, title, role, month_no) GROUP BY ALL
)
SELECT viewer_id, artist_name, string_agg(line, chr(10) ORDER BY latest DESC, line) AS seen_note,
    count(*)::INT AS line_count
FROM lines GROUP BY ALL
