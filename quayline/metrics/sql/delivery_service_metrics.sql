-- Delivery rates and lead-time statistics per order month and warehouse.
WITH shipments AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_shipments
    WHERE day IS NOT NULL
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    warehouse_key,
    count(DISTINCT order_id) AS volume,
    count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(volume, 0) AS otif_rate,
    count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(volume, 0) AS on_time_rate,
    count(DISTINCT order_id) FILTER (is_in_full > 0) / nullif(volume, 0) AS in_full_rate,
    count(DISTINCT order_id) FILTER (is_perfect_order > 0) / nullif(volume, 0) AS perfect_rate,
    count(DISTINCT order_id) FILTER (is_late > 0) / nullif(volume, 0) AS late_rate,
    count(DISTINCT order_id) FILTER (is_advance > 0) / nullif(volume, 0) AS advance_rate,
    count(DISTINCT order_id) FILTER (is_canceled_ship > 0) / nullif(volume, 0) AS failed_rate,
    count(DISTINCT order_id) FILTER (coalesce(is_on_time, 0) <= 0) AS sla_breaches,
    avg(days_ship_real) AS lead_mean,
    median(days_ship_real::DOUBLE) AS lead_median,
    var_samp(days_ship_real) AS lead_variance,
    stddev_samp(days_ship_real) AS lead_std,
    avg(days_ship_scheduled) AS scheduled_mean,
    avg(late_delivery_risk::INT) AS predicted_late_rate
FROM shipments
GROUP BY 1, 2
