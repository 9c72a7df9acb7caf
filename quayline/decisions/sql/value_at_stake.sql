-- The network's risks in dollars.
WITH service AS (
    WITH outcomes AS (
        SELECT min(if(is_otif > 0, 1, 0)) AS otif, min(if(is_perfect_order > 0, 1, 0)) AS perfect
        FROM fact_orders
        WHERE order_id IS NOT NULL
        GROUP BY order_id
    ), network AS (
        SELECT count(*) AS n, count(*) FILTER (otif = 1) AS wins, avg(otif) AS p, avg(perfect) AS perfect
        FROM outcomes
    )
    SELECT
        n AS orders,
        wins AS otif_orders,
        100 * p AS otif_pct,
        100 * perfect AS perfect_order_pct,
        100 * (p + 1.96 ** 2 / (2 * n)
            - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
            / (1 + 1.96 ** 2 / n) AS otif_low,
        100 * (p + 1.96 ** 2 / (2 * n)
            + 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
            / (1 + 1.96 ** 2 / n) AS otif_high
    FROM network
), retention AS (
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
), growth AS (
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
)
SELECT
    coalesce(sum(net_sales), 0) AS revenue,
    coalesce(sum(line_profit), 0) AS profit,
    coalesce(sum(net_sales) FILTER (is_late > 0), 0) AS late_revenue,
    coalesce(sum(line_profit) FILTER (is_late > 0), 0) AS late_profit,
    100 * late_revenue / nullif(revenue, 0) AS late_share_pct,
    (SELECT 92 - otif_pct FROM service) AS otif_gap_pp,
    (SELECT otif_low FROM service) AS otif_low,
    (SELECT otif_high FROM service) AS otif_high,
    (SELECT coalesce(sum(freight_cost), 0) FROM fact_shipments) AS freight,
    (SELECT coalesce(sum(delay_cost), 0) FROM fact_shipments) AS delay_cost,
    (SELECT coalesce(sum(freight_cost), 0) FROM fact_shipments WHERE is_advance > 0) AS expedite_freight,
    (SELECT coalesce(sum(unfilled_value), 0) FROM fact_inventory) AS unfilled_value,
    (SELECT coalesce(customers * avg_ltv * churn_180d_pct / 100, 0) FROM retention) AS ltv_at_risk,
    (SELECT delta_m FROM growth WHERE calendar_year = 2017) AS yoy_delta_m
FROM fact_orders
WHERE is_revenue > 0
