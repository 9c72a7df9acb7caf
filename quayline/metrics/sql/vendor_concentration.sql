-- The revenue shares of the top vendor, preferred vendors and class A per month and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), vendors AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        lines.vendor_key,
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS sold,
        coalesce(sum(net_sales) FILTER (is_revenue > 0 AND preferred_flag > 0), 0) AS preferred,
        coalesce(sum(net_sales) FILTER (is_revenue > 0 AND abc_class = 'A'), 0) AS class_a
    FROM lines LEFT JOIN dim_product USING (product_key)
    GROUP BY 1, 2, 3
)
SELECT
    month_start,
    warehouse_key,
    count(vendor_key) AS vendor_count,
    sum(sold) AS revenue,
    max(sold) FILTER (vendor_key IS NOT NULL) / nullif(revenue, 0) AS top_vendor_share,
    sum(preferred) / nullif(revenue, 0) AS preferred_share,
    sum(class_a) / nullif(revenue, 0) AS class_a_share
FROM vendors
GROUP BY 1, 2
