-- uses: events_timeline, document_values
WITH titles AS (
    SELECT DISTINCT t.venue_id, title, value IS NULL AS is_new, value AS kept_colour
    FROM events_timeline t
    LEFT JOIN document_values d
        ON doc_name = 'title_colours' AND d.venue_id = t.venue_id AND key = title
    WHERE title IS NOT NULL
), free AS (
    SELECT venue_id, value,
        row_number() OVER (PARTITION BY venue_id ORDER BY min(try_cast(key AS INT))) AS turn
    FROM document_values d
    WHERE doc_name = 'palette' AND value IS NOT NULL
        AND NOT EXISTS (FROM titles t WHERE t.venue_id = d.venue_id AND kept_colour = value)
    GROUP BY venue_id, value
)
SELECT venue_id, title, is_new, kept_colour, coalesce(kept_colour, value) AS colour
FROM (
    SELECT *, row_number() OVER (PARTITION BY venue_id, is_new ORDER BY title) AS turn FROM titles
)
LEFT JOIN free USING (venue_id, turn)
