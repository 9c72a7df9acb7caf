-- Shipments, lateness, freight and delay cost per carrier.
SELECT
    carrier_key,
    count(*) AS shipments,
    100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
    coalesce(sum(freight_cost), 0) AS freight,
    coalesce(sum(delay_cost), 0) AS delay_cost
FROM fact_shipments
WHERE carrier_key IS NOT NULL
GROUP BY carrier_key
