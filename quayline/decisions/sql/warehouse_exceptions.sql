-- The twelve warehouses with most late revenue.
WITH lines AS (
    SELECT * FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
), listed AS (
    SELECT
        warehouse_name,
        coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_late > 0), 0) AS late_revenue,
        row_number() OVER (ORDER BY round(late_revenue, 2) DESC, warehouse_name)::INT AS rank,
        100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
        100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct,
        count(DISTINCT order_id) AS orders
    FROM lines
    GROUP BY warehouse_name
), outcomes AS (
    SELECT warehouse_name, min(if(is_otif > 0, 1, 0)) AS otif
    FROM lines
    WHERE order_id IS NOT NULL
    GROUP BY warehouse_name, warehouse_key, order_id
), tried AS (
    SELECT warehouse_name, count(*) AS n, sum(otif)::BIGINT AS wins, avg(otif) AS p FROM outcomes GROUP BY 1
)
SELECT
    warehouse_name, rank, late_revenue, late_pct, otif_pct, orders,
    coalesce(n, 0) AS trials,
    coalesce(wins, 0) AS successes,
    100 * (p + 1.96 ** 2 / (2 * n)
        - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
        / (1 + 1.96 ** 2 / n) AS otif_low,
    100 * (p + 1.96 ** 2 / (2 * n)
        + 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
        / (1 + 1.96 ** 2 / n) AS otif_high
FROM listed LEFT JOIN tried USING (warehouse_name)
WHERE rank <= 12
