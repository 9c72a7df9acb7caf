-- Calls, speed, tokens, cache hits and cost per model route.
SELECT
    route,
    count(*) AS calls,
    count(*) FILTER (cache_hit > 0) AS cache_hits,
    avg(latency_ms) AS avg_latency_ms,
    avg(ttft_ms) AS avg_ttft_ms,
    avg(tokens_per_sec) AS avg_tokens_per_sec,
    coalesce(sum(tokens_in), 0)::BIGINT AS tokens_in,
    coalesce(sum(tokens_out), 0)::BIGINT AS tokens_out,
    coalesce(sum(cost_usd), 0) AS cost_usd,
    sum(cache_hits) OVER () / sum(calls) OVER () AS overall_hit_rate
FROM (SELECT DISTINCT * FROM request_log)
WHERE route IS NOT NULL
GROUP BY 1
