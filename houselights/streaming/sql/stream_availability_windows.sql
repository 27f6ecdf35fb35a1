-- uses: availability_history
SELECT performance_id, date_trunc('hour', polled_at) AS hour_start, count(*) AS poll_count,
    min(free_count) AS min_free, max(free_count) AS max_free, avg(free_count) AS mean_free
FROM availability_history GROUP BY ALL
