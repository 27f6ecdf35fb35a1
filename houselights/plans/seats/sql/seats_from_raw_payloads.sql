-- uses: readable_payloads, payload_entries
WITH polls AS (
    SELECT venue_id, performance_id, fetched_at,
        max(payload_id) FILTER (payload_type = 'seats') AS seats_id,
        max(payload_id) FILTER (payload_type = 'prices') AS prices_id,
        max(payload_id) FILTER (payload_type = 'zone_ids') AS zones_id
    FROM readable_payloads WHERE performance_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(payload_type = 'price_types')
), seats AS MATERIALIZED (
    SELECT polls.*, entry_no AS seat_no, @integer(entry, '$.Id') AS seat_id,
        @integer(entry, '$.SectionId') AS section_id, @integer(entry, '$.ZoneId') AS zone_id,
        @text(entry, '$.SeatRow') || @text(entry, '$.SeatNumber') AS seat_name,
        coalesce(@integer(entry, '$.SeatStatusId') = 0, false) AS is_available
    FROM polls JOIN payload_entries ON payload_id = seats_id
), prices AS MATERIALIZED (
    SELECT payload_id AS prices_id, @integer(entry, '$.ZoneId') AS zone_id,
        CASE WHEN @boolean(entry, '$.Enabled') THEN @number(entry, '$.Price') END AS price
    FROM payload_entries WHERE payload_type = 'prices'
), zones AS MATERIALIZED (
    SELECT payload_id AS zones_id, entry_no AS zone_no, @integer(entry, '$.Zone.Id') AS zone_id,
        @text(entry, '$.Zone.ZoneGroup.AliasDescription') AS zone_name
    FROM payload_entries WHERE payload_type = 'zone_ids'
)
SELECT venue_id, performance_id, fetched_at, seat_id, section_id, seat_name, zone_name, price,
    is_available
FROM seats JOIN prices USING (prices_id, zone_id) JOIN zones USING (zones_id, zone_id)
QUALIFY row_number() OVER (
    PARTITION BY seats_id, seat_id, section_id ORDER BY price, seat_no, zone_no
) = 1
