-- Every vendor's rates, risk, score and rank.
WITH network AS (
    SELECT
        coalesce(count(DISTINCT order_id) FILTER (is_late > 0) / nullif(count(DISTINCT order_id), 0), 0) AS late,
        coalesce(stddev_samp(days_ship_real), 0) AS spread
    FROM fact_shipments
), vendors AS (
    SELECT
        vendor_key,
        count(DISTINCT order_id) AS orders,
        count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(orders, 0) AS reliability,
        count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(orders, 0) AS sla_rate,
        count(DISTINCT order_id) FILTER (is_canceled > 0) / nullif(orders, 0) AS cancel_rate,
        count(DISTINCT order_id) FILTER (is_canceled > 0 OR is_fraud > 0) / nullif(orders, 0) AS defect_rate,
        avg(days_ship_real) AS lead_time,
        coalesce(sum(line_profit) FILTER (is_revenue > 0), 0)
            / nullif(sum(net_sales) FILTER (is_revenue > 0), 0) AS margin,
        (SELECT 0.5 * late + 0.15 * spread / 6 FROM network) AS network_risk
    FROM fact_orders
    WHERE vendor_key IS NOT NULL
    GROUP BY 1
)
SELECT
    * EXCLUDE (network_risk),
    least(1, network_risk + 0.25 * coalesce(defect_rate, 0) + 0.1 * coalesce(cancel_rate, 0)) AS risk,
    40 * coalesce(reliability, 0) + 25 * (1 - coalesce(defect_rate, 0)) + 20 * (1 - risk)
        + 15 * least(1, coalesce(margin, 0) / 0.12) AS score,
    dense_rank() OVER (ORDER BY round(score, 6) DESC) AS score_rank
FROM vendors
