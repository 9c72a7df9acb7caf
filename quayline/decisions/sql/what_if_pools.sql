-- The dollars that each scenario addresses.
WITH pools AS (
    SELECT
        'close_late_warehouse' AS scenario,
        warehouse_name AS scope,
        0.25::DOUBLE AS fraction,
        coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_late > 0), 0) AS pool
    FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
    GROUP BY warehouse_name
    UNION ALL
    SELECT 'close_late_network', 'NETWORK', 0.25, coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_late > 0), 0)
    FROM fact_orders
    UNION ALL
    SELECT 'cut_expedite', 'NETWORK', 0.30, coalesce(sum(freight_cost) FILTER (is_advance > 0), 0)
    FROM fact_shipments
)
SELECT *, pool * fraction AS addressed FROM pools
