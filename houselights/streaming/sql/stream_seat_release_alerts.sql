-- uses: seat_steps
SELECT performance_id, seat_id, section_id, polled_at AS released_at,
    previous_at AS previous_polled_at, previous_status AS previous_status_id
FROM seat_steps WHERE seat_status_id IN (0, 4) AND previous_status NOT IN (0, 4)
