-- The monthly control totals of the reporting store.
WITH facts AS (
    SELECT 'fact_orders' AS table_name, order_ts AS ts, net_sales AS amount FROM fact_orders
    UNION ALL SELECT 'fact_shipments', ship_ts, freight_cost FROM fact_shipments
    UNION ALL SELECT 'fact_inventory', snapshot_ts, on_hand_value FROM fact_inventory
    UNION ALL SELECT 'fact_procurement', po_ts, po_value FROM fact_procurement
    UNION ALL SELECT 'fact_returns', return_ts, return_value FROM fact_returns
)
SELECT
    table_name,
    coalesce(strftime(ts, '%Y-%m'), 'none') AS period,
    count(*) AS row_count,
    coalesce(sum(amount), 0) AS amount
FROM facts
WHERE ts IS NULL OR (ts >= '2015-01-01' AND ts < '2018-03-01')
GROUP BY 1, 2
