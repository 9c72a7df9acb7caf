-- Every note that contains terms of a question, by comparing every pair.
WITH terms AS (
    SELECT case_id, unnest(regexp_split_to_array(lower(question), '[\pZ\x09-\x0d\x{85}]+')) AS term FROM eval_cases
), notes AS (
    SELECT doc_name, written_at, lower(concat_ws(' ', body, array_to_string(tags, ' '))) AS content
    FROM knowledge_docs
    WHERE kind != 'policy'
)
SELECT
    case_id,
    doc_name,
    count(*)::INT AS score,
    row_number() OVER (PARTITION BY case_id ORDER BY score DESC, written_at DESC NULLS LAST, doc_name) AS rank
FROM terms JOIN notes ON length(term) >= 3 AND contains(content, term)
GROUP BY case_id, doc_name, written_at
