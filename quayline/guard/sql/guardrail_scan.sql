-- The guardrail findings on every request.
WITH requests AS (
    SELECT DISTINCT *, coalesce(request_text, '') AS content FROM request_log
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
    request_id,
    list_where(
        ['prompt_injection', 'jailbreak', 'pii:email', 'pii:ssn_like', 'pii:phone', 'sql_write', 'sample_policy'],
        [n > 0 FOR n IN [prompt_injection, jailbreak, pii_email, pii_ssn_like, pii_phone, sql_write, sample_policy]]
    ) AS rules,
    (blocking + sample_policy)::INT AS findings,
    blocking = 0 AS allowed
FROM findings
