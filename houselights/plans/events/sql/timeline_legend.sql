-- uses: events_timeline
SELECT venue_id, title,
    row_number() OVER (PARTITION BY venue_id ORDER BY min(bar_start_utc), title)::INT AS legend_no,
    min(bar_start_utc) AS first_bar_utc, count(*) AS bar_count
FROM events_timeline WHERE title IS NOT NULL GROUP BY venue_id, title
