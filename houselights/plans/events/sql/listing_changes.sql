-- uses: readable_payloads, listed_events
WITH successive AS (
    SELECT payload_id, venue_id,
        lag(payload_id) OVER (PARTITION BY venue_id ORDER BY fetched_at, payload_id) AS earlier_id
    FROM readable_payloads WHERE payload_type = 'events' QUALIFY earlier_id IS NOT NULL
), listed AS (
    SELECT payload_id AS listing_id, production_id, starts_utc, min(title) AS title
    FROM listed_events GROUP BY ALL
)
SELECT payload_id, production_id, starts_utc, venue_id,
    CASE WHEN earlier.listing_id IS NULL THEN 'added' WHEN later.listing_id IS NULL THEN 'removed'
        WHEN earlier.title IS DISTINCT FROM later.title THEN 'retitled' END AS change_kind,
    earlier.title AS old_title, later.title AS new_title
FROM (FROM successive JOIN listed ON listing_id = earlier_id) AS earlier
FULL JOIN (FROM successive JOIN listed ON listing_id = payload_id) AS later
    USING (payload_id, venue_id, production_id, starts_utc)
WHERE change_kind IS NOT NULL
