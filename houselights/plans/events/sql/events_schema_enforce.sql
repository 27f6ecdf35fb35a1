SELECT venue_id, production_id, performance_id,
    CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS DATE)
        WHEN regexp_full_match(date_text, '\d{1,13}') THEN epoch_ms(date_text::BIGINT)::DATE
    END AS local_date,
    CASE WHEN regexp_full_match(time_text, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.000000)?')
            THEN time_text[:8]
        WHEN regexp_full_match(time_text, '\d{1,13}')
            THEN strftime(epoch_ms(time_text::BIGINT), '%H:%M:%S')
    END AS local_time,
    NULL::VARCHAR AS season_id,
    date_text IS NOT NULL AND local_date IS NULL AS date_failed,
    time_text IS NOT NULL AND local_time IS NULL AS time_failed
FROM stored_events
