-- The segments that order from each supplier's warehouses.
WITH demand AS (
    SELECT
        segment,
        warehouse_key,
        coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
        count(DISTINCT order_id) AS orders
    FROM fact_orders JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
    WHERE segment IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    vendor_key,
    segment,
    sum(late_revenue) AS late_revenue,
    sum(orders)::BIGINT AS orders,
    list(warehouse_key ORDER BY warehouse_key) AS via_warehouses
FROM (SELECT DISTINCT vendor_key, warehouse_key FROM fact_orders WHERE vendor_key IS NOT NULL)
JOIN demand USING (warehouse_key)
GROUP BY 1, 2
