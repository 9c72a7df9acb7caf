-- Sales and service metrics by each dimension in turn.
WITH members AS (
    SELECT
        unnest(['market', 'region', 'vendor', 'carrier', 'mode', 'warehouse', 'category', 'abc_class', 'segment'])
            AS dimension,
        unnest([
            o.market_code, region_key::VARCHAR, o.vendor_key::VARCHAR, carrier_key::VARCHAR, mode_code,
            warehouse_name, category_name, abc_class, segment
        ]) AS member,
        order_id, net_sales, line_profit, is_revenue, is_otif, is_on_time
    FROM fact_orders o
    LEFT JOIN dim_warehouse USING (warehouse_key)
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN (SELECT DISTINCT * FROM dim_customer) USING (customer_key)
)
SELECT
    dimension,
    member,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
    coalesce(sum(line_profit) FILTER (is_revenue > 0), 0) AS profit,
    count(DISTINCT order_id) AS order_volume,
    count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(count(DISTINCT order_id), 0) AS reliability,
    count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(count(DISTINCT order_id), 0) AS sla_rate,
    revenue / (SELECT nullif(sum(net_sales), 0) FROM fact_orders WHERE is_revenue > 0) AS revenue_share
FROM members
GROUP BY 1, 2
