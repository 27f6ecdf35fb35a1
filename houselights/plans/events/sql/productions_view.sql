-- uses: production_folders
WITH decoded AS (
    SELECT *, list_transform([title_text, time_text, location_name], lambda written: CASE
        WHEN regexp_full_match(written, '([^%]|%[0-9A-Fa-f]{2})*')
        THEN coalesce(try(url_decode(replace(written, '+', ' '))), written) ELSE written END
    ) AS texts
    FROM production_folders
)
SELECT venue_id, texts[1] AS title, production_text::BIGINT AS production_id,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END
        AS local_date,
    CASE WHEN regexp_full_match(texts[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.000000')
        THEN texts[2][:8] END AS local_time,
    id_text AS performance_id, texts[3] AS location_name,
    epoch_ms(@rounded(timestamp_ns, 1000000000) * 1000) AS starts_utc
FROM decoded
