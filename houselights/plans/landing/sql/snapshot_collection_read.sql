-- uses: snapshot_cells
SELECT venue_id, doc_name[12:] AS doc_key, row_key,
    max(@text(value, '$')) FILTER (name = 'name') AS artist_name,
    max(@text(value, '$')) FILTER (name = 'role') AS role_name,
    max(@text(value, '$')) FILTER (name = 'title') AS title,
    max(@id(value, '$')) FILTER (name = 'performance_id') AS performance_id,
    epoch_ms(max(@integer(value, '$')) FILTER (name = 'timestamp')) AS starts_utc,
    max(@boolean(value, '$')) FILTER (name = 'is_replacing') AS is_replacing
FROM snapshot_cells
WHERE starts_with(doc_name, 'seen_casts/')
GROUP BY venue_id, doc_name, row_key
