-- All products ranked by how often they run out.
WITH products AS (
    SELECT
        product_key,
        product_name,
        category_name,
        abc_class,
        100 * count(*) FILTER (stockout_flag > 0) / count(*) AS stockout_pct,
        avg(on_hand_units / nullif(demand_units, 0)) FILTER (demand_units > 0) AS coverage_ratio,
        coalesce(sum(unfilled_units), 0) AS unfilled_units
    FROM fact_inventory JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY stockout_pct DESC, unfilled_units DESC, product_key) AS rank
FROM products
