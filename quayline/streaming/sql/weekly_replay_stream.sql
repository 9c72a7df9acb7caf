-- Weekly ticks with poor weeks flagged.
SELECT
    date_trunc('week', order_ts)::DATE AS week_start,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
    coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_late > 0), 0) AS late_revenue,
    100 * count(*) FILTER (is_otif > 0) / count(*) AS otif_pct,
    count(DISTINCT order_id) AS orders,
    if(otif_pct < 32 OR late_revenue / greatest(revenue, 1) > 0.7, 'anomaly', 'order_week') AS kind
FROM fact_orders
WHERE order_ts IS NOT NULL
GROUP BY 1
