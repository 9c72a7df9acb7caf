-- The fifteen categories with most revenue.
SELECT
    row_number() OVER (ORDER BY round(coalesce(sum(net_sales), 0), 2) DESC, category_name NULLS LAST)::INT AS rank,
    category_name,
    coalesce(sum(net_sales), 0) / 1e6 AS revenue_m,
    100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct
FROM fact_orders JOIN dim_product USING (product_key)
WHERE is_revenue > 0
GROUP BY category_name
QUALIFY rank <= 15
