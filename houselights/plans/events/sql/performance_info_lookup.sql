-- uses: production_partition_keys
WITH asked AS (
    SELECT request_id, unnest(regexp_extract_all(performance_ref, '\d+'))::BIGINT AS number
    FROM task_requests
    WHERE task_name = 'seats'
        AND regexp_full_match(performance_ref, '\d{1,18}|\[ *\d{1,18}( *, *\d{1,18})* *\]')
), matched AS (
    SELECT DISTINCT request_id, performance_id, title, local_date, local_time
    FROM asked JOIN production_partition_keys
        ON @digits(performance_id) AND try_cast(performance_id AS BIGINT) = number
)
SELECT request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY local_date, local_time, performance_id, title
    )::INT AS line_no,
    performance_id, title, local_date, local_time, strftime(local_date, '%b %-d, %Y') AS date_label
FROM matched
