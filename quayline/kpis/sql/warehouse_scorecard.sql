-- Orders, line-level OTIF and net sales per warehouse key.
SELECT
    warehouse_key,
    count(DISTINCT order_id) AS orders,
    100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct,
    coalesce(sum(net_sales), 0) / 1e6 AS net_sales_m
FROM fact_orders
GROUP BY warehouse_key
