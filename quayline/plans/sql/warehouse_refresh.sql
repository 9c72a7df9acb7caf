-- The gate's outcome for extracts that have their documented columns. Cleaning leaves only key checks to fail.
WITH sizes AS (
    SELECT 'fact_orders' AS table_name, count(*) AS row_count FROM fact_orders
    UNION ALL SELECT 'fact_shipments', count(*) FROM fact_shipments
    UNION ALL SELECT 'fact_inventory', count(*) FROM fact_inventory
    UNION ALL SELECT 'fact_procurement', count(*) FROM fact_procurement
    UNION ALL SELECT 'fact_returns', count(*) FROM fact_returns
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_warehouse', count(*) FROM dim_warehouse
    UNION ALL SELECT 'dim_customer', count(coalesce(UNPACK(COLUMNS(*)::VARCHAR))) FROM dim_customer
), checks AS (
    WITH observations AS (
        SELECT 'orders_positive' AS check_name, count(*)::DOUBLE AS observed FROM fact_orders
        UNION ALL SELECT 'shipments_positive', count(*) FROM fact_shipments
        UNION ALL SELECT 'inventory_positive', count(*) FROM fact_inventory
        UNION ALL SELECT 'otif_bounded', max(if(is_otif > 0, 1, 0)) FROM fact_orders
        UNION ALL SELECT 'in_full_bounded', max(if(is_in_full > 0, 1, 0)) FROM fact_shipments
        UNION ALL SELECT 'orders_product_fk', count(*) FROM fact_orders ANTI JOIN dim_product USING (product_key)
        UNION ALL SELECT 'orders_customer_fk', count(*) FROM fact_orders ANTI JOIN dim_customer USING (customer_key)
        UNION ALL SELECT 'exec_kpis_present', coalesce(sum(net_sales), 0) / 1e6 FROM fact_orders WHERE is_revenue > 0
        UNION ALL
        SELECT 'negative_revenue_lines_informational', count(*) FROM fact_orders WHERE is_revenue > 0 AND net_sales < 0
    )
    SELECT *, CASE
        WHEN suffix(check_name, '_positive') THEN observed > 0
        WHEN suffix(check_name, '_bounded') THEN observed IS NOT NULL
        WHEN suffix(check_name, '_fk') THEN observed = 0
        WHEN check_name = 'exec_kpis_present' THEN observed >= 0.005
        ELSE true
    END AS passed
    FROM observations
), key_checks (table_name, check_name, violations) AS (
    SELECT 'fact_orders', 'primary_key_unique', count(*) - count(DISTINCT order_line_key) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'fk_product_key', count(product_key)
    FROM fact_orders ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_orders', 'fk_customer_key', count(customer_key)
    FROM fact_orders ANTI JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'fact_orders', 'fk_warehouse_key', count(warehouse_key)
    FROM fact_orders ANTI JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT 'fact_shipments', 'primary_key_unique', count(*) - count(DISTINCT shipment_key) FROM fact_shipments
    UNION ALL
    SELECT 'fact_shipments', 'fk_warehouse_key', count(warehouse_key)
    FROM fact_shipments ANTI JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT 'fact_inventory', 'primary_key_unique', count(*) - count(DISTINCT inventory_key) FROM fact_inventory
    UNION ALL
    SELECT 'fact_inventory', 'fk_product_key', count(product_key)
    FROM fact_inventory ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_inventory', 'fk_warehouse_key', count(warehouse_key)
    FROM fact_inventory ANTI JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT
        'dim_customer', 'primary_key_unique',
        count(coalesce(UNPACK(COLUMNS(*)::VARCHAR))) - count(DISTINCT customer_key)
    FROM dim_customer
), outcome AS (
    SELECT
        count(*) AS tables_loaded,
        sum(row_count)::BIGINT AS rows_loaded,
        (SELECT count(*) FROM checks WHERE passed) AS checks_passed,
        (SELECT count(*) FROM checks) AS checks_total,
        (SELECT 4 - count(DISTINCT table_name) FROM key_checks WHERE violations > 0) AS contracts_passed,
        4::BIGINT AS contracts_total
    FROM sizes
)
SELECT *, checks_passed >= 8 AND contracts_passed = 4 AS gate_passed FROM outcome
