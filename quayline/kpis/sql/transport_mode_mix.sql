-- Share, lateness and freight of each transport mode.
SELECT
    mode_code,
    count(*) AS shipments,
    100 * count(*) / sum(count(*)) OVER () AS share_pct,
    100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
    coalesce(sum(freight_cost), 0) AS freight
FROM fact_shipments
GROUP BY mode_code
