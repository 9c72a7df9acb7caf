-- The hashed word vector of every chunk.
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
), texts AS (
    SELECT chunk_id, chunk_text AS content FROM chunks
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
)
SELECT chunk_id, len(buckets) AS token_count, embedding FROM vectors
