-- The statuses that each seats request selects.
WITH typed AS (
    SELECT *, [
        @trim(piece)::BIGINT FOR piece IN string_split(coalesce(status_filter, ''), ',')
        IF regexp_full_match(@trim(piece), '[+-]?\d{1,18}')
    ] AS numbers
    FROM task_requests WHERE task_name = 'seats'
)
SELECT *, coalesce(list_min(numbers) < 0, false) AS is_negated,
    CASE WHEN len(numbers) = 0 THEN [0, 4]
        WHEN is_negated THEN [id FOR id IN range(20) IF NOT list_has_any(numbers, [id, -id])]
        ELSE numbers END AS statuses
FROM typed
