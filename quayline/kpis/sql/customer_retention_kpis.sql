-- Customer count, mean lifetime value, 90-day retention and 180-day inactivity.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), known AS (
    SELECT
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS monetary,
        (SELECT max(day) FROM lines) - max(day) AS recency
    FROM lines
    WHERE customer_key IN (SELECT customer_key FROM dim_customer)
    GROUP BY customer_key
)
SELECT
    count(*) AS customers,
    avg(monetary) AS avg_ltv,
    100 * avg(if(recency <= 90, 1, 0)) AS retained_90d_pct,
    100 * avg(if(recency > 180, 1, 0)) AS churn_180d_pct
FROM known
