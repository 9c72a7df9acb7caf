WITH purchases AS (
    SELECT *, CASE WHEN po_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(po_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_procurement WHERE day IS NOT NULL
),
shipments AS (
    SELECT *, CASE WHEN order_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_shipments WHERE day IS NOT NULL
),
returned AS (
    SELECT *, CASE WHEN return_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(return_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_returns WHERE day IS NOT NULL
),
lines AS (
    SELECT *, CASE WHEN order_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_orders WHERE day IS NOT NULL
),
receipts AS (
    SELECT vendor_key, date_trunc('month', day) AS month, avg(if(is_on_time_receipt, 1, 0)) AS value
    FROM purchases WHERE vendor_key IS NOT NULL GROUP BY ALL
),
category_returns AS (
    SELECT category_name, date_trunc('month', day) AS month, coalesce(sum(return_value), 0) AS amount
    FROM returned JOIN dim_product USING (product_key) WHERE category_name IS NOT NULL GROUP BY ALL
),
category_sales AS (
    SELECT category_name, date_trunc('month', day) AS month, sum(net_sales) AS sold
    FROM lines JOIN dim_product USING (product_key) WHERE is_revenue > 0 GROUP BY ALL
),
judged (rule, subject, period_start, value, breached) AS (
    SELECT 'vendor_receipts', CAST(r.vendor_key AS VARCHAR), r.month, r.value,
        round(r.value, 9) < 0.8 AND round(earlier.value, 9) < 0.8
    FROM receipts r
    LEFT JOIN receipts earlier ON earlier.vendor_key = r.vendor_key AND earlier.month = r.month - INTERVAL 1 MONTH
    UNION ALL
    SELECT 'preferred_mix', 'NETWORK', date_trunc('month', day) AS month,
        CASE WHEN abs(sum(po_value)) >= 1e-6
            THEN coalesce(sum(po_value) FILTER (preferred_flag > 0), 0) / sum(po_value) END AS value,
        round(value, 9) < 0.75
    FROM purchases LEFT JOIN dim_vendor USING (vendor_key) GROUP BY month
    UNION ALL
    SELECT 'expedite_share', 'NETWORK', week, avg(if(is_advance > 0, 1, 0)) AS value, round(value, 9) > 0.2
    FROM (SELECT DISTINCT CAST(date_trunc('week', day) AS DATE) AS week FROM shipments)
    JOIN shipments ON day BETWEEN week - 21 AND week + 6 GROUP BY week
    UNION ALL
    SELECT 'air_share', 'NETWORK', date_trunc('month', day) AS month, avg(if(mode_code = 'FIR', 1, 0)) AS value,
        round(value, 9) > 0.2
    FROM shipments GROUP BY month
    UNION ALL
    SELECT 'category_returns', category_name, month, CASE WHEN abs(sold) >= 1e-6 THEN amount / sold END AS value,
        round(value, 9) > 0.08
    FROM category_returns LEFT JOIN category_sales USING (category_name, month)
)
SELECT rule, subject, CAST(period_start AS DATE) AS period_start, value, coalesce(breached, false) AS breached
FROM judged
