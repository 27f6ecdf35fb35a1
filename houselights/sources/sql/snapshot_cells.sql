-- The cells of the column-wise snapshots.
-- uses: newest_documents
SELECT venue_id, doc_name, series.key AS name, cell.key AS row_key, cell.value
FROM newest_documents, json_each(document, '$.data') AS series, json_each(series.value) AS cell
WHERE json_type(document, '$.data') = 'OBJECT' AND series.type = 'OBJECT'
