-- Revenue, profit and orders per year, with the change from the year just before.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), years AS (
    SELECT
        year(day)::INT AS calendar_year,
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) / 1e6 AS revenue_m,
        coalesce(sum(line_profit) FILTER (is_revenue > 0), 0) / 1e6 AS profit_m,
        count(DISTINCT order_id) FILTER (is_revenue > 0) AS orders
    FROM lines
    GROUP BY 1
)
SELECT y.*, y.revenue_m - earlier.revenue_m AS delta_m
FROM years y
LEFT JOIN years earlier ON earlier.calendar_year = y.calendar_year - 1
