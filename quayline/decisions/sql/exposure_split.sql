-- Each warehouse's late revenue, split into volume and excess.
WITH lines AS (
    SELECT order_id, warehouse_name, is_late, if(is_revenue > 0, coalesce(net_sales, 0), 0) AS sales
    FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
    WHERE order_id IS NOT NULL
), placed AS (
    SELECT
        first(warehouse_name ORDER BY sales DESC, warehouse_name DESC) AS warehouse_name,
        max(if(is_late > 0, 1, 0)) AS late,
        coalesce(sum(sales) FILTER (is_late > 0), 0) AS late_sales
    FROM lines
    GROUP BY order_id
), pools AS (
    SELECT warehouse_name, count(*) AS orders, sum(late)::BIGINT AS late_orders, sum(late_sales) AS late_revenue
    FROM placed
    GROUP BY 1
)
SELECT
    *,
    (sum(late_orders) OVER () - late_orders) / nullif(sum(orders) OVER () - orders, 0) AS rest_late_rate,
    orders * rest_late_rate * if(late_orders = 0, 0, late_revenue / late_orders) AS volume_dollars,
    late_revenue - volume_dollars AS excess_dollars,
    if(late_revenue = 0, 0 * rest_late_rate, excess_dollars / late_revenue) AS excess_share,
    CASE
        WHEN rest_late_rate IS NULL THEN NULL
        WHEN round(late_revenue, 2) > 0 AND round(late_revenue, 2) = max(round(late_revenue, 2)) OVER ()
            AND abs(excess_share) < 0.1 THEN 'large_not_later'
        WHEN excess_share >= 0.5 THEN 'later'
        ELSE 'mixed'
    END AS reading
FROM pools
