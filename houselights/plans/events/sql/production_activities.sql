WITH states AS (
    SELECT page_url,
        try(url_decode(regexp_extract(
            list_filter(
                regexp_extract_all(html, '(?is)<script[^>]*>(.*?)</script>', 1),
                lambda script: contains(script, '__INITIAL_STATE__')
            )[1],
            '"([^"]*)"', 1
        ))) AS state
    FROM site_pages WHERE page_kind = 'production'
    QUALIFY row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, page_id DESC) = 1
), activities AS (
    SELECT page_url, @id(activity, '$.id') AS performance_id, @text(activity, '$.date') AS date_text
    FROM (SELECT *, unnest(json_extract(@json(state), '$.activities[*]')) AS activity FROM states)
)
SELECT *, @local(starts_utc) AS starts_local,
    row_number() OVER (PARTITION BY page_url ORDER BY starts_utc, performance_id)::INT
        AS position_no
FROM (SELECT DISTINCT page_url, performance_id, @instant(date_text) AS starts_utc FROM activities)
WHERE performance_id IS NOT NULL AND starts_utc IS NOT NULL
