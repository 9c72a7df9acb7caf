-- The violations of each table's data contract.
WITH checks (table_name, check_name, violations) AS (
    SELECT 'fact_orders', 'required_columns', count(*)
    FROM unnest([
        'order_line_key', 'order_item_id', 'order_id', 'order_date_key', 'order_ts', 'customer_key', 'product_key',
        'region_key', 'warehouse_key', 'vendor_key', 'carrier_key', 'market_code', 'mode_code', 'status_code',
        'status_group', 'payment_type', 'source_system_key', 'quantity', 'unit_price', 'gross_sales',
        'discount_amount', 'discount_rate', 'net_sales', 'line_profit', 'profit_ratio', 'cogs_amount',
        'days_ship_real', 'is_canceled', 'is_fraud', 'is_revenue', 'is_late', 'is_on_time', 'is_otif',
        'is_perfect_order', 'landed_at'
    ]) documented (column_name)
    ANTI JOIN (DESCRIBE fact_orders) USING (column_name)
    UNION ALL
    SELECT 'fact_orders', 'primary_key_unique', count(*) - count(DISTINCT order_line_key) FROM fact_orders
    UNION ALL
    SELECT 'fact_orders', 'flag_' || name || '_01', value
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS('^is_|_flag$') IN (0, 1), true)) FROM fact_orders) ON COLUMNS(*))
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
    SELECT 'fact_shipments', 'required_columns', count(*)
    FROM unnest([
        'shipment_key', 'order_id', 'order_date_key', 'ship_date_key', 'order_ts', 'ship_ts', 'customer_key',
        'region_key', 'warehouse_key', 'carrier_key', 'market_code', 'mode_code', 'status_code',
        'source_system_key', 'days_ship_real', 'days_ship_scheduled', 'days_delay', 'late_delivery_risk', 'is_late',
        'is_on_time', 'is_advance', 'is_canceled_ship', 'is_in_full', 'is_otif', 'is_perfect_order', 'line_count',
        'unit_count', 'net_sales_amount', 'freight_cost', 'delay_cost', 'co2_kg', 'distance_km_proxy'
    ]) documented (column_name)
    ANTI JOIN (DESCRIBE fact_shipments) USING (column_name)
    UNION ALL
    SELECT 'fact_shipments', 'primary_key_unique', count(*) - count(DISTINCT shipment_key) FROM fact_shipments
    UNION ALL
    SELECT 'fact_shipments', 'flag_' || name || '_01', value
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS('^is_|_flag$') IN (0, 1), true)) FROM fact_shipments) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_shipments', 'fk_warehouse_key', count(warehouse_key)
    FROM fact_shipments ANTI JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT 'fact_inventory', 'required_columns', count(*)
    FROM unnest([
        'inventory_key', 'date_key', 'product_key', 'warehouse_key', 'vendor_key', 'source_system_key',
        'on_hand_units', 'on_hand_value', 'receipts_units', 'issues_units', 'demand_units', 'unfilled_units',
        'unfilled_value', 'backorder_units', 'backorder_value', 'stockout_flag', 'safety_stock_units',
        'reorder_point_units', 'target_dos', 'snapshot_ts', 'source_class'
    ]) documented (column_name)
    ANTI JOIN (DESCRIBE fact_inventory) USING (column_name)
    UNION ALL
    SELECT 'fact_inventory', 'primary_key_unique', count(*) - count(DISTINCT inventory_key) FROM fact_inventory
    UNION ALL
    SELECT 'fact_inventory', 'flag_' || name || '_01', value
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS('^is_|_flag$') IN (0, 1), true)) FROM fact_inventory) ON COLUMNS(*))
    UNION ALL
    SELECT 'fact_inventory', 'fk_product_key', count(product_key)
    FROM fact_inventory ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'fact_inventory', 'fk_warehouse_key', count(warehouse_key)
    FROM fact_inventory ANTI JOIN dim_warehouse USING (warehouse_key)
    UNION ALL
    SELECT 'dim_customer', 'required_columns', count(*)
    FROM unnest([
        'customer_key', 'customer_name', 'first_name', 'last_name', 'segment', 'bill_to_city', 'bill_to_state',
        'bill_to_postal', 'bill_to_country', 'latitude', 'longitude', 'last_contact_date', 'source_system_key'
    ]) documented (column_name)
    ANTI JOIN (DESCRIBE dim_customer) USING (column_name)
    UNION ALL
    SELECT 'dim_customer', 'primary_key_unique', count(*) - count(DISTINCT customer_key) FROM dim_customer
)
SELECT *, violations = 0 AS passed FROM checks
