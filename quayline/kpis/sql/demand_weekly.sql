-- Demand per week, category and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
)
SELECT
    date_trunc('week', day)::DATE AS week_start,
    category_name,
    warehouse_key,
    isoyear(day)::INT AS iso_year,
    week(day)::INT AS week_of_year,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
    count(DISTINCT order_id) AS orders
FROM lines JOIN dim_product USING (product_key)
GROUP BY ALL
