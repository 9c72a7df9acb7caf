-- Pearson correlations of the service flags on revenue lines.
WITH lines AS (
    SELECT *, if(is_late > 0, 1, 0) AS late, if(is_otif > 0, 1, 0) AS otif, if(is_perfect_order > 0, 1, 0) AS perfect
    FROM fact_orders
    WHERE is_revenue > 0
), points AS (
    SELECT 'late_vs_days_ship' AS pair, late AS x, days_ship_real::DOUBLE AS y FROM lines
    UNION ALL SELECT 'otif_vs_profit', otif, line_profit FROM lines
    UNION ALL SELECT 'late_vs_discount', late, discount_rate FROM lines
    UNION ALL SELECT 'perfect_vs_otif', perfect, otif FROM lines
)
SELECT pair, count(y) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT unnest(['late_vs_days_ship', 'otif_vs_profit', 'late_vs_discount', 'perfect_vs_otif']) AS pair)
LEFT JOIN (SELECT * FROM points WHERE isfinite(y)) USING (pair)
GROUP BY pair
