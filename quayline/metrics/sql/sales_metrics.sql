-- Sales measures per month and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    warehouse_key,
    count(*) AS order_lines,
    count(DISTINCT order_id) AS order_volume,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
    coalesce(sum(gross_sales) FILTER (is_revenue > 0), 0) AS gross_sales,
    coalesce(sum(discount_amount) FILTER (is_revenue > 0), 0) AS discount,
    coalesce(sum(line_profit) FILTER (is_revenue > 0), 0) AS profit,
    coalesce(sum(cogs_amount) FILTER (is_revenue > 0), 0) AS cogs,
    coalesce(sum(quantity) FILTER (is_revenue > 0), 0)::BIGINT AS units_sold,
    count(DISTINCT customer_key) FILTER (is_revenue > 0) AS active_customers,
    discount / nullif(sum(gross_sales) FILTER (is_revenue > 0), 0) AS discount_rate,
    profit / nullif(revenue, 0) AS margin,
    revenue / nullif(count(DISTINCT order_id) FILTER (is_revenue > 0), 0) AS aov,
    profit / nullif(count(DISTINCT order_id) FILTER (is_revenue > 0), 0) AS profit_per_order,
    revenue / nullif(units_sold, 0) AS asp,
    revenue / nullif(active_customers, 0) AS revenue_per_customer,
    coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_perfect_order > 0), 0) AS perfect_revenue,
    avg(if(is_revenue > 0, 1, 0)) AS line_fill_rate
FROM lines
GROUP BY 1, 2
