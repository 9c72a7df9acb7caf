-- Timely and overdue lines per order week.
WITH lines AS (
    SELECT *, date_trunc('week', order_ts)::DATE AS week_start, landed_at >= week_start + INTERVAL 14 DAY AS overdue
    FROM fact_orders
    WHERE order_ts IS NOT NULL
)
SELECT
    week_start,
    count(*) FILTER (NOT overdue) AS timely_lines,
    count(*) FILTER (overdue) AS overdue_lines,
    coalesce(sum(net_sales) FILTER (is_revenue > 0 AND NOT overdue), 0) AS timely_revenue,
    coalesce(sum(net_sales) FILTER (is_revenue > 0 AND overdue), 0) AS overdue_revenue
FROM lines
GROUP BY 1
