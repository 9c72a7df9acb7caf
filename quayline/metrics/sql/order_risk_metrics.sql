-- Cancellations, fraud, payment, backlog, exceptions and returns per month and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), returned_lines AS (
    SELECT *, try_strptime(if(return_date_key >= 10000000, return_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_returns
    WHERE day IS NOT NULL
), both_facts AS (
    FROM lines
    UNION ALL BY NAME
    SELECT day, warehouse_key, if(source_system_key = 1, order_id, NULL) AS returned_order FROM returned_lines
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    warehouse_key,
    count(DISTINCT order_id) AS order_volume,
    count(DISTINCT order_id) FILTER (is_canceled > 0) / nullif(order_volume, 0) AS cancel_rate,
    count(DISTINCT order_id) FILTER (is_fraud > 0) / nullif(order_volume, 0) AS fraud_rate,
    count(DISTINCT order_id) FILTER (status_code = 'ON_HOLD') / nullif(order_volume, 0) AS on_hold_rate,
    count(DISTINCT order_id) FILTER (status_code = 'PROCESSING') / nullif(order_volume, 0) AS processing_rate,
    count(DISTINCT order_id) FILTER (status_code = 'PENDING_PAYMENT') / nullif(order_volume, 0) AS pending_rate,
    count(DISTINCT order_id) FILTER (status_code IN ('COMPLETE', 'CLOSED')) / nullif(order_volume, 0) AS complete_rate,
    count(DISTINCT order_id) FILTER (payment_type = 'CASH') / nullif(order_volume, 0) AS cash_rate,
    count(DISTINCT order_id) FILTER (payment_type = 'TRANSFER') / nullif(order_volume, 0) AS transfer_rate,
    count(DISTINCT order_id) FILTER (status_group = 'Exception' OR is_late > 0)
        / nullif(order_volume, 0) AS exception_rate,
    count(DISTINCT returned_order) / nullif(order_volume, 0) AS return_rate,
    count(DISTINCT order_id) FILTER (
        status_group IN ('Open', 'Exception') AND coalesce(is_canceled, 0) <= 0 AND coalesce(is_fraud, 0) <= 0
    ) AS backlog,
    coalesce(sum(net_sales) FILTER (
        is_revenue > 0 AND (is_late > 0 OR status_group = 'Exception' OR status_code = 'PENDING_PAYMENT')
    ), 0) AS at_risk_revenue
FROM both_facts
GROUP BY 1, 2
