-- Each warehouse's monthly revenue beside earlier, year-to-date and rolling periods.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), days AS (
    SELECT day, warehouse_key, coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS amount FROM lines GROUP BY 1, 2
), history AS (
    SELECT
        m.*,
        amount,
        day >= month_start AS in_month,
        day >= month_start - INTERVAL 1 MONTH AND day < month_start AS in_prior_month,
        day >= month_start - INTERVAL 12 MONTH AND day < month_start - INTERVAL 11 MONTH AS in_prior_year,
        year(day) = year(month_start) AS in_ytd,
        year(day) = year(month_start) - 1 AND month(day) <= month(month_start) AS in_prior_ytd,
        day >= month_start - INTERVAL 11 MONTH AS in_12m,
        last_day(month_start) - day < 91 AS in_13w
    FROM (SELECT DISTINCT date_trunc('month', day)::DATE AS month_start, warehouse_key FROM days) m
    JOIN days ON days.warehouse_key IS NOT DISTINCT FROM m.warehouse_key AND day <= last_day(month_start)
)
SELECT
    month_start,
    warehouse_key,
    coalesce(sum(amount) FILTER (in_month), 0) AS revenue,
    coalesce(sum(amount) FILTER (in_prior_month), 0) AS prior_month,
    revenue - prior_month AS mom,
    mom / nullif(prior_month, 0) AS mom_rate,
    revenue - coalesce(sum(amount) FILTER (in_prior_year), 0) AS yoy,
    yoy / nullif(sum(amount) FILTER (in_prior_year), 0) AS yoy_rate,
    coalesce(sum(amount) FILTER (in_ytd), 0) AS ytd,
    coalesce(sum(amount) FILTER (in_prior_ytd), 0) AS prior_ytd,
    (ytd - prior_ytd) / nullif(prior_ytd, 0) AS ytd_rate,
    coalesce(sum(amount) FILTER (in_12m), 0) AS rolling_12m,
    coalesce(sum(amount) FILTER (in_13w), 0) AS rolling_13w
FROM history
GROUP BY 1, 2
