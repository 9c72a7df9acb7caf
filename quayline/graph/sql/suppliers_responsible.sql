-- The eight suppliers with most late dollars, and their warehouses.
WITH suppliers AS (
    SELECT
        vendor_key,
        coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
        100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct
    FROM fact_orders
    WHERE vendor_key IS NOT NULL
    GROUP BY 1
), pairs AS (
    SELECT vendor_key, warehouse_key, round(coalesce(sum(net_sales) FILTER (is_late > 0), 0), 2) AS late_there
    FROM fact_orders
    WHERE warehouse_key IS NOT NULL
    GROUP BY 1, 2
), sites AS (
    SELECT vendor_key, list(warehouse_key ORDER BY late_there DESC, warehouse_key) AS ranked FROM pairs GROUP BY 1
)
SELECT
    vendor_key,
    row_number() OVER (ORDER BY round(late_revenue, 2) DESC, vendor_key)::INT AS rank,
    late_revenue,
    otif_pct,
    coalesce(ranked, []) AS warehouse_keys
FROM suppliers LEFT JOIN sites USING (vendor_key)
QUALIFY rank <= 8
