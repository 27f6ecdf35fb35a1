-- The cast rows of artists, under their trimmed names.
SELECT * FROM (SELECT * REPLACE (@trim(artist_name) AS artist_name) FROM stored_casts)
WHERE artist_name NOT IN ('', 'House Orchestra', 'House Chorus')
