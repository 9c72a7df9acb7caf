-- Closing stock levels and flows per month and warehouse. arg_max passes over days without a value.
WITH counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), days AS (
    SELECT day, warehouse_key, sum(COLUMNS('_(units|value)$')), count(*) FILTER (stockout_flag > 0) AS stockouts
    FROM counts GROUP BY 1, 2
), months AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        arg_max(on_hand_units, day) AS on_hand_units,
        arg_max(on_hand_value, day) AS on_hand_value,
        arg_max(backorder_units, day) AS backorder_units,
        arg_max(backorder_value, day) AS backorder_value,
        arg_max(safety_stock_units, day) AS safety_stock_units,
        arg_max(reorder_point_units, day) AS reorder_point_units,
        coalesce(sum(receipts_units), 0) AS receipts_units,
        coalesce(sum(issues_units), 0) AS issues_units,
        sum(stockouts)::BIGINT AS stockout_events
    FROM days GROUP BY 1, 2
)
SELECT
    * EXCLUDE (stockout_events),
    backorder_units / nullif(coalesce(on_hand_units, 0) + coalesce(backorder_units, 0), 0) AS backorder_rate,
    on_hand_units / nullif(coalesce(on_hand_units, 0) + 2 * coalesce(safety_stock_units, 0), 0) AS utilization,
    stockout_events
FROM months
