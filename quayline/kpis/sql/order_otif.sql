-- Order-level OTIF and perfect-order rates with a Wilson interval.
WITH outcomes AS (
    SELECT min(if(is_otif > 0, 1, 0)) AS otif, min(if(is_perfect_order > 0, 1, 0)) AS perfect
    FROM fact_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id
), network AS (
    SELECT count(*) AS n, count(*) FILTER (otif = 1) AS wins, avg(otif) AS p, avg(perfect) AS perfect
    FROM outcomes
)
SELECT
    n AS orders,
    wins AS otif_orders,
    100 * p AS otif_pct,
    100 * perfect AS perfect_order_pct,
    100 * (p + 1.96 ** 2 / (2 * n)
        - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
        / (1 + 1.96 ** 2 / n) AS otif_low,
    100 * (p + 1.96 ** 2 / (2 * n)
        + 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
        / (1 + 1.96 ** 2 / n) AS otif_high
FROM network
