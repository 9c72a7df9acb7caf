-- Customers, revenue and line-level service per segment.
SELECT
    segment,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) / 1e6 AS revenue_m,
    100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct,
    100 * avg(if(is_late > 0, 1, 0)) AS late_pct
FROM fact_orders JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
GROUP BY segment
