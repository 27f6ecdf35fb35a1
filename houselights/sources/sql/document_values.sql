-- The text values of the documents that are flat arrays or objects.
-- uses: newest_documents
SELECT venue_id, doc_name, item.key, @text(item.value, '$') AS value
FROM newest_documents, json_each(document) AS item
WHERE (doc_name IN ('palette', 'missing_casts') AND json_type(document) = 'ARRAY')
    OR (doc_name IN ('title_colours', 'soonest') AND json_type(document) = 'OBJECT')
