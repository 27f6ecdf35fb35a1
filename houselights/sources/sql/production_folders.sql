-- The stored productions that have a sound path, with its values as written.
SELECT * EXCLUDE (folders), unnest(folders)
FROM (
    SELECT *, regexp_extract(
        file_path,
        '^title=([^/]*)/productionId=([0-9]{1,18})/date=([^/]*)/time=([^/]*)'
            || '/performanceId=([^/]*)/[^/]*$',
        ['title_text', 'production_text', 'date_text', 'time_text', 'id_text']
    ) AS folders
    FROM stored_productions
)
WHERE folders.production_text <> ''
