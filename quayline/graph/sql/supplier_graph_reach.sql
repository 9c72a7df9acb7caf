-- The nodes that late dollars connect to the worst supplier, found one layer at a time.
WITH RECURSIVE edges AS (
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
        SELECT 'warehouse:' || warehouse_key, 'HOLDS', 'inventory:' || warehouse_key, NULL, NULL,
            NULL FROM fact_inventory
    )
    SELECT
        source_id, rel, target_id,
        coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
        count(DISTINCT order_id) AS orders
    FROM supported
    WHERE source_id IS NOT NULL AND target_id IS NOT NULL
    GROUP BY ALL
), links AS (
    SELECT unnest([source_id, target_id]) AS near, unnest([target_id, source_id]) AS far
    FROM edges
    WHERE round(late_revenue, 2) > 0
), worst AS (
    SELECT 'supplier:' || vendor_key AS node_id
    FROM fact_orders
    WHERE vendor_key IS NOT NULL
    GROUP BY vendor_key
    ORDER BY round(coalesce(sum(net_sales) FILTER (is_late > 0), 0), 2) DESC, vendor_key
    LIMIT 1
), reached (node_id, hops, via_node) USING KEY (node_id) AS (
    SELECT node_id, 0, NULL::VARCHAR FROM worst
    UNION ALL
    SELECT far, min(hops) + 1, min(near)
    FROM reached JOIN links ON near = node_id
    WHERE far NOT IN (SELECT node_id FROM recurring.reached)
    GROUP BY far
)
SELECT node_id, split_part(node_id, ':', 1) AS node_type, hops, via_node FROM reached
