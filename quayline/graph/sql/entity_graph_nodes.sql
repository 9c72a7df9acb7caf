-- The nodes of the entity graph.
WITH lines AS (
    SELECT
        'supplier:' || vendor_key AS supplier,
        'warehouse:' || warehouse_key AS warehouse,
        'segment:' || segment AS segment,
        'product:' || product_key AS product,
        'region:' || market_code AS region,
        order_id, net_sales, is_late, is_otif
    FROM fact_orders LEFT JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
), mentions AS (
    SELECT
        unnest([supplier, warehouse, segment, product, region]) AS node_id,
        if(is_late > 0, net_sales, 0) AS late_sales,
        if(is_otif > 0, 100, 0) AS otif
    FROM lines
    UNION ALL
    SELECT unnest(['warehouse:' || warehouse_key, 'inventory:' || warehouse_key]), 0, NULL FROM fact_inventory
)
SELECT
    node_id,
    split_part(node_id, ':', 1) AS node_type,
    coalesce(sum(late_sales), 0) AS late_revenue,
    avg(otif) AS otif_pct
FROM mentions
WHERE node_id IS NOT NULL
GROUP BY 1
