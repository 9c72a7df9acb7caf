-- The three chunks that share most tokens with each question, by comparing every pair.
WITH chunks AS (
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
), texts AS MATERIALIZED (
    SELECT
        *,
        list_distinct(regexp_extract_all(lower(content), '[a-z0-9]+')) AS tokens,
        list_distinct(regexp_extract_all(lower(split_part(content, chr(10), 1)), '[a-z0-9]+')) AS heading
    FROM (
        SELECT * RENAME (chunk_text AS content) FROM chunks
        UNION ALL BY NAME
        SELECT case_id, question AS content FROM eval_cases
    )
), pairs AS (
    SELECT
        q.case_id, c.doc_name, c.section, c.chunk_id,
        len(list_intersect(q.tokens, c.tokens))::INT AS overlap,
        overlap / (sqrt(len(q.tokens)) + 1e-6) AS score,
        left(c.content, 500) AS snippet
    FROM texts q JOIN texts c ON q.case_id IS NOT NULL AND c.chunk_id IS NOT NULL
)
SELECT
    case_id,
    row_number() OVER (PARTITION BY case_id ORDER BY score DESC, doc_name, section)::INT AS rank,
    chunk_id, overlap, score, snippet
FROM pairs
WHERE overlap > 0
QUALIFY rank <= 3
