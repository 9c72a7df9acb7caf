-- The spread of each product's daily units.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), days AS (
    SELECT product_key, sum(quantity) AS units
    FROM lines
    WHERE is_revenue > 0 AND product_key IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product_key, day
)
SELECT
    product_key,
    count(*) AS selling_days,
    avg(units) AS mean_units,
    stddev_samp(units) AS std_units,
    std_units / nullif(mean_units, 0) AS demand_cv
FROM days
GROUP BY 1
