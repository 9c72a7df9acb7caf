-- The share of stock value in unmoved, slow and fast products per month and warehouse.
WITH counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), marked AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        day, warehouse_key, c.product_key, abc_class, on_hand_value,
        p.product_key IS NOT NULL
            AND coalesce(sum(issues_units) OVER (PARTITION BY month_start, warehouse_key, c.product_key), 0) = 0
            AS dead
    FROM counts c LEFT JOIN dim_product p ON p.product_key = c.product_key
), totalled AS (
    SELECT
        *,
        sum(on_hand_value) OVER that_day AS all_stock,
        sum(on_hand_value) FILTER (dead) OVER that_day AS dead_stock,
        sum(on_hand_value) FILTER (abc_class = 'C') OVER that_day AS slow_stock,
        sum(on_hand_value) FILTER (abc_class = 'A') OVER that_day AS fast_stock
    FROM marked
    WINDOW that_day AS (PARTITION BY day, warehouse_key)
)
SELECT
    month_start,
    warehouse_key,
    coalesce(arg_max(all_stock, day), 0) AS stock_value,
    count(DISTINCT product_key) FILTER (dead) AS dead_products,
    coalesce(arg_max(dead_stock, day), 0) / nullif(stock_value, 0) AS dead_share,
    coalesce(arg_max(slow_stock, day), 0) / nullif(stock_value, 0) AS slow_share,
    coalesce(arg_max(fast_stock, day), 0) / nullif(stock_value, 0) AS fast_share
FROM totalled
GROUP BY 1, 2
