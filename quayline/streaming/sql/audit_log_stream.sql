-- One audit row per investigation and permitted SQL call.
SELECT DISTINCT
    request_id,
    ts,
    if(surface = 'agent', 'investigate', 'sql') AS action,
    left(actor, 6) AS actor_prefix,
    user_role AS detail_role,
    if(surface = 'agent', left(request_text, 80), NULL) AS detail_q
FROM request_log
WHERE surface = 'agent' OR (surface = 'sql' AND user_role IS DISTINCT FROM 'viewer')
