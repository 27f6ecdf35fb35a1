SELECT *,
    performance_count / sum(performance_count) OVER (PARTITION BY replaced_name) AS cover_share,
    row_number() OVER (
        PARTITION BY replaced_name ORDER BY performance_count DESC, stand_in_name
    )::INT AS cover_no
FROM (
    SELECT @trim(replaced_name) AS replaced_name, @trim(artist_name) AS stand_in_name,
        count(DISTINCT performance_id) AS performance_count
    FROM stored_casts WHERE is_replacing GROUP BY 1, 2
)
WHERE replaced_name <> '' AND stand_in_name <> ''
