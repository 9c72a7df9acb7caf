-- The three best chunks by words, vectors and headings, by comparing every pair.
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
), bucketed AS (
    SELECT *, [
        ('0x' || right(md5(word), 8))::UBIGINT % 64
        FOR word IN regexp_split_to_array(lower(content), '[\pZ\x09-\x0d\x{85}]+') IF word != ''
    ] AS buckets
    FROM texts
), counted AS (
    SELECT *, [len([b FOR b IN buckets IF b = i])::DOUBLE FOR i IN range(64)] AS counts FROM bucketed
), measured AS (
    SELECT *, greatest(sqrt(list_dot_product(counts, counts)), 1) AS norm FROM counted
), vectors AS MATERIALIZED (
    SELECT *, [n / norm FOR n IN counts] AS embedding FROM measured
), pairs AS (
    SELECT
        q.case_id, c.doc_name, c.section, c.chunk_id,
        len(list_intersect(q.tokens, c.tokens)) / (sqrt(len(q.tokens)) + 1e-6) AS lexical_score,
        list_dot_product(q.embedding, c.embedding) AS dense_score,
        0.05::DOUBLE * len(list_intersect(q.tokens, c.heading)) AS bonus,
        0.45 * lexical_score + 0.55 * dense_score + bonus AS score,
        left(c.content, 500) AS snippet,
        c.title || ' (' || c.chunk_id || ')' AS citation
    FROM vectors q JOIN vectors c ON q.case_id IS NOT NULL AND c.chunk_id IS NOT NULL
)
SELECT
    case_id,
    row_number() OVER (PARTITION BY case_id ORDER BY round(score, 9) DESC, bonus, doc_name, section)::INT AS rank,
    chunk_id, score, lexical_score, dense_score, bonus, snippet, citation
FROM pairs
QUALIFY rank <= 3
