-- Headline figures over the revenue lines.
SELECT
    coalesce(sum(net_sales), 0) / 1e6 AS revenue_m,
    coalesce(sum(line_profit), 0) / 1e6 AS profit_m,
    100 * profit_m / nullif(revenue_m, 0) AS margin_pct,
    count(DISTINCT order_id) AS orders,
    revenue_m * 1e6 / nullif(orders, 0) AS aov,
    100 * avg(if(is_otif > 0, 1, 0)) AS otif_line_pct
FROM fact_orders
WHERE is_revenue > 0
