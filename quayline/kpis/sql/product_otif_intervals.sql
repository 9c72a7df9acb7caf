-- Each product's order-level OTIF rate with a Wilson interval.
WITH outcomes AS (
    SELECT product_key, min(if(is_otif > 0, 1, 0)) AS otif
    FROM fact_orders
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
    GROUP BY product_key, order_id
), products AS (
    SELECT product_key, count(*) AS n, sum(otif)::BIGINT AS wins, avg(otif) AS p, 1.959963984540054::DOUBLE AS z
    FROM outcomes
    GROUP BY product_key
)
SELECT
    product_key,
    n AS trials,
    wins AS successes,
    p AS otif_rate,
    (p + z ** 2 / (2 * n)) / (1 + z ** 2 / n) AS center,
    if(wins = 0, 0, (p + z ** 2 / (2 * n)
        - z * sqrt(p * (1 - p) / n + z ** 2 / (4 * n ** 2)))
        / (1 + z ** 2 / n)) AS ci_low,
    if(wins = n, 1, (p + z ** 2 / (2 * n)
        + z * sqrt(p * (1 - p) / n + z ** 2 / (4 * n ** 2)))
        / (1 + z ** 2 / n)) AS ci_high
FROM products
