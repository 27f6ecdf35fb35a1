-- uses: document_values
SELECT venue_id, key AS title, value AS colour FROM document_values WHERE doc_name = 'title_colours'
