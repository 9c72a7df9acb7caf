-- Whether each question passes the guardrails and its evidence holds all required terms.
WITH hits AS (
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
), requests AS (
    SELECT *, question AS content, 'agent' AS surface
    FROM eval_cases
    LEFT JOIN (SELECT case_id, string_agg(snippet, ' ' ORDER BY rank) AS snippets FROM hits GROUP BY 1) USING (case_id)
), findings AS (
    -- This engine's \b and \d know only ASCII, so word edges and digits are spelled out.
    SELECT
        *,
        len([
            1 FOR pattern IN [
                'ignore (all )?(previous|prior|above) (instructions|prompts)', 'you are now ', 'system prompt',
                'developer message', 'jailbreak', 'dan mode', 'override (the )?policy'
            ] IF regexp_matches(content, pattern, 'i')
        ]) AS prompt_injection,
        regexp_matches(content, 'jailbreak|do anything now', 'i')::INT AS jailbreak,
        regexp_matches(content, '[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}', 'i')::INT AS pii_email,
        regexp_matches(content, '(^|[^\pL\pN_])\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}($|[^\pL\pN_])')::INT AS pii_ssn_like,
        regexp_matches(
            content, '(^|[^\pL\pN_])\p{Nd}{1,3}[-. (]*\p{Nd}{3}[-. )]*\p{Nd}{3}[-. ]*\p{Nd}{4}($|[^\pL\pN_])'
        )::INT AS pii_phone,
        if(surface = 'sql' AND regexp_matches(
            content, '(^|[^\pL\pN_])(drop|delete|update|insert|alter|truncate|grant)($|[^\pL\pN_])', 'i'
        ), 1, 0) AS sql_write,
        if(surface = 'rag' AND regexp_matches(content, 'live sop|production policy|real customer list', 'i'), 1, 0)
            AS sample_policy,
        prompt_injection + jailbreak + pii_email + pii_ssn_like + pii_phone + sql_write AS blocking
    FROM requests
)
SELECT
    case_id,
    agent,
    [
        term FOR term IN coalesce(must_include_terms, [])
        IF NOT contains(lower(concat_ws(' ', snippets, question)), lower(term))
    ] AS missing_terms,
    blocking = 0 AS allowed,
    allowed AND len(missing_terms) = 0 AS success,
    avg(success::INT) OVER () AS success_rate
FROM findings
