SELECT venue_id, seat_id, seat_row || seat_number AS seat_name,
    'https://media.example/view-from-seat/seat-'
        || replace(seat_number || '-' || seat_row || '-' || screen_id, ' ', '_')
        || '.jpg' AS view_url
FROM seat_polls
QUALIFY row_number() OVER (
    PARTITION BY venue_id, seat_id ORDER BY polled_at DESC, performance_id, section_id
) = 1
