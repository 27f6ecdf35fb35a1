-- uses: appearances, started_events
WITH roles AS (
    SELECT artist_name, role_name AS top_role FROM appearances WHERE role_name IS NOT NULL
    GROUP BY artist_name, role_name
    QUALIFY row_number() OVER (
        PARTITION BY artist_name ORDER BY count(DISTINCT performance_id) DESC, role_name
    ) = 1
)
SELECT artist_name, count(DISTINCT performance_id) AS performance_count,
    count(DISTINCT a.venue_id) AS venue_count,
    count(DISTINCT performance_id) FILTER (is_replacing) AS stand_in_count, top_role,
    min(starts_utc) AS first_starts_utc, max(starts_utc) AS last_starts_utc
FROM appearances a
LEFT JOIN started_events USING (performance_id)
LEFT JOIN roles USING (artist_name)
GROUP BY ALL
