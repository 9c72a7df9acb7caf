-- The month-end snapshot of each vendor.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
)
SELECT
    vendor_key,
    last_day(day) AS month_end,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(quantity) FILTER (is_revenue > 0), 0)::BIGINT AS units,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
    coalesce(sum(line_profit) FILTER (is_revenue > 0), 0) AS profit,
    avg(days_ship_real) AS lead_time,
    stddev_samp(days_ship_real) AS lead_time_std,
    count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(orders, 0) AS reliability,
    count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(orders, 0) AS sla_rate,
    1 - count(DISTINCT order_id) FILTER (is_canceled > 0 OR is_fraud > 0) / nullif(orders, 0) AS quality,
    least(
        1,
        0.5 * count(DISTINCT order_id) FILTER (is_late > 0) / greatest(orders, 1)
            + 0.25 * coalesce(1 - quality, 0)
            + 0.15 * coalesce(lead_time_std, 0) / 6
            + 0.1 * count(DISTINCT order_id) FILTER (is_canceled > 0) / greatest(orders, 1)
    ) AS risk
FROM lines
WHERE vendor_key IS NOT NULL
GROUP BY 1, 2
