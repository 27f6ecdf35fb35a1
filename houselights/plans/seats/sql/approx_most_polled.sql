SELECT performance_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM seat_polls GROUP BY performance_id QUALIFY estimated_rows * 100 >= total_rows
