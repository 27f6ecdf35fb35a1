-- uses: readable_payloads, payload_casts
WITH named AS (
    SELECT DISTINCT payload_id, role_name, artist_name FROM payload_casts
    WHERE artist_name IS NOT NULL
), ends AS (
    SELECT performance_id, first(payload_id ORDER BY fetched_at, payload_id) AS oldest_id,
        last(payload_id ORDER BY fetched_at, payload_id) AS newest_id
    FROM readable_payloads WHERE payload_type = 'cast' GROUP BY performance_id
), compared AS (
    SELECT * FROM ends
    WHERE oldest_id IN (SELECT payload_id FROM named)
        AND newest_id IN (SELECT payload_id FROM named)
), oldest AS (
    SELECT performance_id, role_name, artist_name FROM compared JOIN named ON payload_id = oldest_id
), newest AS (
    SELECT performance_id, role_name, artist_name FROM compared JOIN named ON payload_id = newest_id
)
SELECT *, 'joined' AS change_kind FROM (FROM newest EXCEPT FROM oldest)
UNION ALL
SELECT *, 'left' FROM (FROM oldest EXCEPT FROM newest)
