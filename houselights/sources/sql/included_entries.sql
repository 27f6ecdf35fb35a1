-- One row per included entry of a readable payload.
-- uses: readable_payloads
SELECT payload_id, entry_no, @text(entry, '$.type') AS type, @text(entry, '$.id') AS id,
    @text(entry, '$.attributes.title') AS title, @text(entry, '$.attributes.name') AS name,
    @text(entry, '$.attributes.role') AS role, @text(entry, '$.attributes.slug') AS slug
FROM (
    SELECT payload_id, generate_subscripts(included, 1) AS entry_no, unnest(included) AS entry
    FROM readable_payloads
)
