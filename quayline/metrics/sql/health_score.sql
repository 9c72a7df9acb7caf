-- One score per month and warehouse, with its ingredients.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), shipments AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_shipments
    WHERE day IS NOT NULL
), counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), parts AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(count(DISTINCT order_id), 0) AS sla_rate,
        sum(quantity) FILTER (is_revenue > 0) AS sold,
        sum(quantity) FILTER (is_canceled > 0) AS canceled,
        coalesce(sum(line_profit) FILTER (is_revenue > 0), 0)
            / nullif(sum(net_sales) FILTER (is_revenue > 0), 0) AS margin
    FROM lines GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(count(DISTINCT order_id), 0) AS otif_rate,
        count(DISTINCT order_id) FILTER (is_perfect_order > 0) / nullif(count(DISTINCT order_id), 0) AS perfect_rate
    FROM shipments GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT
        date_trunc('month', day)::DATE AS month_start, warehouse_key,
        sum(unfilled_units) AS unfilled, avg(if(stockout_flag > 0, 1, 0)) AS stockout_rate
    FROM counts GROUP BY 1, 2
), months AS (
    SELECT month_start, warehouse_key, max(COLUMNS(* EXCLUDE (month_start, warehouse_key))) FROM parts GROUP BY 1, 2
)
SELECT
    month_start, warehouse_key, otif_rate, perfect_rate, sla_rate,
    coalesce(sold, 0) / nullif(coalesce(sold, 0) + coalesce(unfilled, 0) + coalesce(canceled, 0), 0) AS fill_rate,
    margin,
    stockout_rate,
    30 * coalesce(otif_rate, 0) + 20 * coalesce(perfect_rate, 0) + 15 * coalesce(fill_rate, 0)
        + 15 * least(1, coalesce(margin, 0) / 0.12) + 10 * (1 - coalesce(stockout_rate, 0))
        + 10 * coalesce(sla_rate, 0) AS score
FROM months
