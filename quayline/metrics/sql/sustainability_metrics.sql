-- Emissions, mode shares and a score per month and warehouse.
WITH shipments AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_shipments
    WHERE day IS NOT NULL
), lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    warehouse_key,
    coalesce(sum(co2), 0) AS co2_kg,
    coalesce(sum(co2), 0) / nullif(count(DISTINCT order_id), 0) AS co2_per_shipment,
    coalesce(sum(co2), 0) / nullif(sum(revenue), 0) AS intensity,
    count(DISTINCT order_id) FILTER (mode_code = 'FIR') / nullif(count(DISTINCT order_id), 0) AS air_share,
    count(DISTINCT order_id) FILTER (mode_code IN ('STD', 'SEC')) / nullif(count(DISTINCT order_id), 0) AS ground_share,
    count(DISTINCT order_id) FILTER (mode_code IN ('FIR', 'SAM'))
        / nullif(count(DISTINCT order_id), 0) AS expedite_share,
    50 * coalesce(ground_share, 0) + 30 * least(1, coalesce(0.05 / nullif(intensity, 0), 0))
        + 20 * (1 - coalesce(expedite_share, 0)) AS score,
    coalesce(sum(co2), 0) * (1 - 0.45 * coalesce(air_share, 0)) AS co2_if_shifted
FROM (
    SELECT day, warehouse_key, order_id, mode_code, co2_kg AS co2 FROM shipments
    UNION ALL BY NAME
    SELECT day, warehouse_key, if(is_revenue > 0, net_sales, NULL) AS revenue FROM lines
)
GROUP BY 1, 2
