-- The newest version of each document, parsed if it is JSON.
SELECT venue_id, doc_name, @json(body) AS document
FROM store_documents
QUALIFY row_number() OVER (
    PARTITION BY venue_id, doc_name ORDER BY written_at DESC, doc_id DESC
) = 1
