-- uses: lowest_offers
WITH numbers AS (
    SELECT performance_id, section_id, seat_row, try_cast(seat_number AS BIGINT) AS number,
        min(price) AS price
    FROM seat_polls
    SEMI JOIN (SELECT performance_id, max(polled_at) AS polled_at FROM seat_polls GROUP BY ALL)
        USING (performance_id, polled_at)
    JOIN lowest_offers USING (performance_id, polled_at, zone_id)
    WHERE seat_status_id = 0 AND seat_row IS NOT NULL AND @digits(seat_number) AND number > 0
        AND price IS NOT NULL
    GROUP BY ALL
)
SELECT performance_id, section_id, seat_row,
    min(number) AS first_number, max(number) AS last_number,
    count(*) AS seat_count, sum(price) AS total_price
FROM (
    SELECT *, number - row_number()
        OVER (PARTITION BY performance_id, section_id, seat_row ORDER BY number) AS run
    FROM numbers
)
GROUP BY performance_id, section_id, seat_row, run HAVING count(*) >= 2
