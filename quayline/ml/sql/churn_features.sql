-- Each known customer's features and inactivity label.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), known AS (
    SELECT
        customer_key,
        count(DISTINCT order_id) AS frequency,
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS monetary,
        ((SELECT max(day) FROM lines) - max(day))::INT AS recency_days,
        (max(day) - min(day))::INT AS tenure_days,
        avg(if(is_otif > 0, 1, 0)) AS avg_otif,
        avg(if(is_late > 0, 1, 0)) AS avg_late
    FROM lines
    WHERE customer_key IN (SELECT customer_key FROM dim_customer)
    GROUP BY 1
)
SELECT *, recency_days > 180 AS churned FROM known
