-- uses: started_events
SELECT venue_id, production_id, performance_id, nullif(title, '') AS title,
    nullif(location_name, '') AS location_name,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE) END
        AS local_date,
    CASE WHEN regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.000000')
        THEN time_text[:8] END AS local_time,
    starts_utc
FROM started_events
