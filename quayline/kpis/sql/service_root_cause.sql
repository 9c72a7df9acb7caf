-- Lateness, OTIF and sales by warehouse, category and ABC class.
WITH members AS (
    SELECT 'warehouse' AS dimension, warehouse_name AS member, o.*
    FROM fact_orders o JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT 'category', category_name, o.* FROM fact_orders o JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'abc_class', abc_class, o.* FROM fact_orders o JOIN dim_product USING (product_key)
)
SELECT
    dimension,
    member,
    count(*) AS line_count,
    count(DISTINCT order_id) AS orders,
    100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
    100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct,
    coalesce(sum(net_sales), 0) / 1e6 AS net_sales_m,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) / 1e6 AS revenue_m
FROM members
GROUP BY ALL
