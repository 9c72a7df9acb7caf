-- Network-wide purchase spend, agreed lead time and receipt punctuality.
SELECT
    count(*) AS po_lines,
    coalesce(sum(po_value), 0) / 1e6 AS po_spend_m,
    avg(sla_days) AS avg_sla_days,
    100 * avg(if(is_on_time_receipt, 1, 0)) AS on_time_receipt_pct
FROM fact_procurement
