-- Each warehouse's suppliers in order of late dollars.
WITH pairs AS (
    SELECT
        warehouse_key,
        vendor_key,
        coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
        count(DISTINCT order_id) AS orders,
        row_number() OVER (PARTITION BY warehouse_key ORDER BY round(late_revenue, 2) DESC, vendor_key) AS rank
    FROM fact_orders
    WHERE vendor_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    warehouse_key, vendor_key, warehouse_name, late_revenue, orders, rank,
    count(vendor_key) OVER (PARTITION BY warehouse_key) AS supplier_count
FROM dim_warehouse LEFT JOIN pairs USING (warehouse_key)
