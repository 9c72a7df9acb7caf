WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM (
        SELECT
            doc_id,
            crc32(CAST(doc_id AS VARCHAR)) % 7 = 2 AS held_out,
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
        FROM documents
    )
),
vocabulary AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT CAST(coalesce(sum(uses), 0) AS BIGINT) AS all_tokens, count(*) AS distinct_tokens FROM vocabulary)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(uses) AS n_known,
    (SELECT all_tokens FROM sizes) AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT all_tokens + distinct_tokens + 1 FROM sizes))) AS base_score
FROM tokens LEFT JOIN vocabulary USING (token)
GROUP BY doc_id, held_out
