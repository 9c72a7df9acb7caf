-- The revenue that shipped late.
SELECT
    coalesce(sum(net_sales) FILTER (is_late > 0), 0) / 1e6 AS late_revenue_m,
    1e8 * late_revenue_m / nullif(sum(net_sales), 0) AS late_share_pct
FROM fact_orders
WHERE is_revenue > 0
