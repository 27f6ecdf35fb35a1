-- Each seat of each poll once.
SELECT DISTINCT * FROM seat_polls
