-- Each known product's stock and demand averages and high-risk label.
WITH known AS (
    SELECT
        product_key,
        abc_class,
        count(*) FILTER (stockout_flag > 0) / count(*) AS stockout_rate,
        avg(on_hand_units) AS avg_on_hand,
        avg(demand_units) AS avg_demand,
        avg(unfilled_units) AS avg_unfilled,
        avg(backorder_units) AS avg_backorder,
        avg(safety_stock_units) AS avg_safety
    FROM fact_inventory JOIN dim_product USING (product_key)
    GROUP BY 1, 2
)
SELECT
    * EXCLUDE (abc_class),
    if(avg_demand IS NULL, NULL, avg_on_hand / greatest(avg_demand, 1e-6)) AS coverage,
    if(abc_class IS NULL, -1, dense_rank() OVER (ORDER BY abc_class NULLS LAST) - 1)::INT AS abc_code,
    stockout_rate >= median(stockout_rate) OVER () AS high_risk
FROM known
