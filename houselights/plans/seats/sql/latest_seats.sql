-- The rows of the seats task from each performance's latest poll.
-- uses: seats_task_run
SELECT * FROM seats_task_run
SEMI JOIN (SELECT performance_id, max(polled_at) AS polled_at FROM seat_polls GROUP BY ALL)
    USING (performance_id, polled_at)
