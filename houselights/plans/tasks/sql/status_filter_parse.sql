-- uses: status_lists
SELECT request_id, coalesce(array_to_string(statuses, ', '), '') AS status_ids, is_negated
FROM status_lists
