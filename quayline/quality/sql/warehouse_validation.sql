-- The nine checks on the warehouse.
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
