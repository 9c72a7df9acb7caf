-- Eleven checks on the order extract, and the share that pass.
WITH observations AS (
    SELECT 'extract_complete' AS check_name, (DATE '2018-01-31' - max(order_ts)::DATE)::DOUBLE AS observed
    FROM fact_orders
    UNION ALL
    SELECT 'schema_drift', count(*) FILTER (documented.name IS NULL OR column_name IS NULL)
    FROM unnest([
        'order_line_key', 'order_item_id', 'order_id', 'order_date_key', 'order_ts', 'customer_key', 'product_key',
        'region_key', 'warehouse_key', 'vendor_key', 'carrier_key', 'market_code', 'mode_code', 'status_code',
        'status_group', 'payment_type', 'source_system_key', 'quantity', 'unit_price', 'gross_sales',
        'discount_amount', 'discount_rate', 'net_sales', 'line_profit', 'profit_ratio', 'cogs_amount',
        'days_ship_real', 'is_canceled', 'is_fraud', 'is_revenue', 'is_late', 'is_on_time', 'is_otif',
        'is_perfect_order', 'landed_at'
    ]) documented (name)
    FULL JOIN (DESCRIBE fact_orders) ON column_name = documented.name
    UNION ALL SELECT 'duplicate_keys', count(*) - count(DISTINCT order_line_key) FROM fact_orders
    UNION ALL SELECT 'null_order_id', coalesce(100 * avg(if(order_id IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_customer_key', coalesce(100 * avg(if(customer_key IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_product_key', coalesce(100 * avg(if(product_key IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_warehouse_key', coalesce(100 * avg(if(warehouse_key IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_vendor_key', coalesce(100 * avg(if(vendor_key IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_net_sales', coalesce(100 * avg(if(net_sales IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_is_otif', coalesce(100 * avg(if(is_otif IS NULL, 1, 0)), 0) FROM fact_orders
    UNION ALL SELECT 'null_is_late', coalesce(100 * avg(if(is_late IS NULL, 1, 0)), 0) FROM fact_orders
)
SELECT *, coalesce(observed <= 0, false) AS passed, 100 * avg(passed::INT) OVER () AS score FROM observations
