-- uses: appearances
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS performances
    FROM (SELECT DISTINCT artist_name, performance_id FROM appearances)
)
SELECT a.artist_name,
    row_number() OVER (PARTITION BY a.artist_name ORDER BY count(*) DESC, b.artist_name)::INT
        AS partner_no,
    b.artist_name AS partner_name, count(*) AS shared_count,
    count(*) / (a.performances + b.performances - count(*)) AS overlap
FROM members a
    JOIN members b ON a.performance_id = b.performance_id AND a.artist_name <> b.artist_name
GROUP BY a.artist_name, b.artist_name, a.performances, b.performances
QUALIFY partner_no <= 5
