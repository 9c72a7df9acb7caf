-- The size, columns, grain and domain of each table.
WITH described (table_name, row_count, column_names, grain, domain) AS (
    SELECT 'fact_orders', count(*), (SELECT list(column_name) FROM (DESCRIBE fact_orders)), 'order line', 'oms'
    FROM fact_orders
    UNION ALL
    SELECT 'fact_shipments', count(*), (SELECT list(column_name) FROM (DESCRIBE fact_shipments)), 'shipment', 'tms'
    FROM fact_shipments
    UNION ALL
    SELECT 'fact_inventory', count(*), (SELECT list(column_name) FROM (DESCRIBE fact_inventory)),
        'product x warehouse x date', 'wms'
    FROM fact_inventory
    UNION ALL
    SELECT 'fact_procurement', count(*), (SELECT list(column_name) FROM (DESCRIBE fact_procurement)), 'PO line',
        'procurement'
    FROM fact_procurement
    UNION ALL
    SELECT 'fact_returns', count(*), (SELECT list(column_name) FROM (DESCRIBE fact_returns)), 'return line', 'oms'
    FROM fact_returns
    UNION ALL
    SELECT 'dim_customer', count(*), (SELECT list(column_name) FROM (DESCRIBE dim_customer)), 'customer', 'crm'
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), (SELECT list(column_name) FROM (DESCRIBE dim_product)), 'product', 'mdm'
    FROM dim_product
    UNION ALL
    SELECT 'dim_warehouse', count(*), (SELECT list(column_name) FROM (DESCRIBE dim_warehouse)), 'warehouse', 'wms'
    FROM dim_warehouse
)
SELECT *, table_name = 'dim_customer' AS has_pii FROM described
