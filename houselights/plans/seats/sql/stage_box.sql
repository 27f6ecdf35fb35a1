-- uses: seats_task_run
SELECT performance_id, polled_at, count(*) AS edge_seats, min(x) AS left_x, max(x) AS right_x,
    avg(x) AS middle_x, avg(y) + 120 AS far_y, avg(y) + 60 AS near_y, avg(y) + 90 AS label_y
FROM seats_task_run WHERE zone_name = 'Orchestra Stalls' AND seat_name IN ('A1', 'A29') GROUP BY ALL
