-- Each known customer's orders, lifetime revenue and first and last order day.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
)
SELECT
    customer_key,
    segment,
    count(DISTINCT order_id) AS frequency,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS monetary,
    min(day) AS first_order,
    max(day) AS last_order
FROM lines JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
GROUP BY ALL
