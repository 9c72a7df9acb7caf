WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT
    doc_id,
    max(doc_id) OVER equal_texts AS keep_id,
    count(*) OVER equal_texts AS group_size,
    doc_id = max(doc_id) OVER equal_texts AS kept,
    sha256(text) AS text_sha256
FROM texts
WINDOW equal_texts AS (PARTITION BY text)
