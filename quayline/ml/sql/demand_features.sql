-- Weekly demand per category with lags and a trailing mean.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), weeks AS (
    SELECT
        category_name,
        date_trunc('week', day)::DATE AS week_start,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
        count(DISTINCT (warehouse_key, order_id)) FILTER (order_id IS NOT NULL) AS orders
    FROM lines JOIN dim_product USING (product_key)
    WHERE category_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    *,
    lag(units, 1) OVER series AS lag1,
    lag(units, 2) OVER series AS lag2,
    lag(units, 4) OVER series AS lag4,
    (lag1 + lag2 + lag(units, 3) OVER series + lag4) / 4 AS roll4,
    week(week_start)::INT AS week_of_year,
    month(week_start)::INT AS month_number
FROM weeks
WINDOW series AS (PARTITION BY category_name ORDER BY week_start)
QUALIFY row_number() OVER series > 4
