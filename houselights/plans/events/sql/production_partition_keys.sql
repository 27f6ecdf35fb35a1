-- Bytes that cannot begin or continue a UTF-8 sequence are decoded one escape at a time.
-- uses: production_folders
WITH texts AS (
    SELECT DISTINCT unnest([title_text, date_text, time_text, id_text]) AS written
    FROM production_folders
), decodings AS (
    SELECT written, coalesce(array_to_string(list_transform(
        regexp_extract_all(written,
            '(?is)%[cd][0-9a-f]%[89ab][0-9a-f]|%e[0-9a-f](%[89ab][0-9a-f]){1,2}'
            || '|%f[0-4](%[89ab][0-9a-f]){1,3}|%[0-9a-f]{2}|.'),
        lambda piece: coalesce(try(url_decode(piece)), chr(65533))
    ), ''), '') AS decoded
    FROM texts
)
SELECT DISTINCT venue_id, file_path, t.decoded AS title, production_text::BIGINT AS production_id,
    CASE WHEN regexp_full_match(d.decoded, '\d{4}-\d\d-\d\d') THEN try_cast(d.decoded AS DATE) END
        AS local_date,
    CASE WHEN regexp_full_match(h.decoded, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.000000)?')
        THEN h.decoded[:8] END AS local_time,
    i.decoded AS performance_id,
    production_id || '-' || local_date || '-' || local_time AS slot_key
FROM production_folders
JOIN decodings t ON t.written = title_text
JOIN decodings d ON d.written = date_text
JOIN decodings h ON h.written = time_text
JOIN decodings i ON i.written = id_text
