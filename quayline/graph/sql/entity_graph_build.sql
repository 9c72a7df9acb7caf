-- The edges of the entity graph.
WITH lines AS (
    SELECT
        'supplier:' || vendor_key AS supplier,
        'warehouse:' || warehouse_key AS warehouse,
        'segment:' || segment AS segment,
        'product:' || product_key AS product,
        'region:' || market_code AS region,
        order_id, net_sales, is_late, is_otif
    FROM fact_orders LEFT JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
), supported AS (
    SELECT
        unnest([supplier, segment, segment, product, warehouse]) AS source_id,
        unnest(['SUPPLIES_WAREHOUSE', 'ORDERS_FROM', 'BUYS', 'SOURCED_FROM', 'SERVES']) AS rel,
        unnest([warehouse, warehouse, product, supplier, region]) AS target_id,
        order_id, net_sales, is_late
    FROM lines
    UNION ALL
    SELECT 'warehouse:' || warehouse_key, 'HOLDS', 'inventory:' || warehouse_key, NULL, NULL, NULL FROM fact_inventory
)
SELECT
    source_id, rel, target_id,
    coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
    count(DISTINCT order_id) AS orders
FROM supported
WHERE source_id IS NOT NULL AND target_id IS NOT NULL
GROUP BY ALL
