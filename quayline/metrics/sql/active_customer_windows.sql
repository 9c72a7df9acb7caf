-- Distinct customers per month and market over shifted, year-to-date and rolling periods.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), history AS (
    SELECT
        m.*,
        if(is_revenue > 0, customer_key, NULL) AS buyer,
        day >= month_start AS in_month,
        day >= month_start - INTERVAL 1 MONTH AND day < month_start AS in_prior_month,
        day >= month_start - INTERVAL 12 MONTH AND day < month_start - INTERVAL 11 MONTH AS in_prior_year,
        year(day) = year(month_start) AS in_ytd,
        year(day) = year(month_start) - 1 AND month(day) <= month(month_start) AS in_prior_ytd,
        day >= month_start - INTERVAL 11 MONTH AS in_12m,
        last_day(month_start) - day < 91 AS in_13w
    FROM (SELECT DISTINCT date_trunc('month', day)::DATE AS month_start, market_code FROM lines) m
    JOIN lines ON lines.market_code IS NOT DISTINCT FROM m.market_code AND day <= last_day(month_start)
)
SELECT
    month_start,
    market_code,
    count(DISTINCT buyer) FILTER (in_month) AS active,
    count(DISTINCT buyer) FILTER (in_prior_month) AS prior_month,
    count(DISTINCT buyer) FILTER (in_prior_year) AS prior_year,
    count(DISTINCT buyer) FILTER (in_ytd) AS ytd,
    count(DISTINCT buyer) FILTER (in_prior_ytd) AS prior_ytd,
    count(DISTINCT buyer) FILTER (in_12m) AS rolling_12m,
    count(DISTINCT buyer) FILTER (in_13w) AS rolling_13w
FROM history
GROUP BY 1, 2
