-- The titled sections of every document.
WITH pieces AS (
    SELECT doc_name, body, unnest(parts) AS part, generate_subscripts(parts, 1) - 1 AS section
    FROM (SELECT *, string_split(body, chr(10) || '## ') AS parts FROM knowledge_docs)
)
SELECT
    doc_name,
    section::INT AS section,
    doc_name || '#sec' || section AS chunk_id,
    regexp_replace(
        ltrim(split_part(body, chr(10), 1), '# '), '^[\pZ\x09-\x0d\x{85}]+|[\pZ\x09-\x0d\x{85}]+$', '', 'g'
    ) AS title,
    regexp_replace(
        if(section = 0, '', '## ') || part, '^[\pZ\x09-\x0d\x{85}]+|[\pZ\x09-\x0d\x{85}]+$', '', 'g'
    ) AS chunk_text
FROM pieces
WHERE length(chunk_text) >= 40
