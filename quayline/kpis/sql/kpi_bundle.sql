-- The six dashboard sections as one long table.
WITH executive AS (
    SELECT
        coalesce(sum(net_sales), 0) / 1e6 AS revenue_m,
        coalesce(sum(line_profit), 0) / 1e6 AS profit_m,
        100 * profit_m / nullif(revenue_m, 0) AS margin_pct,
        count(DISTINCT order_id) AS orders,
        revenue_m * 1e6 / nullif(orders, 0) AS aov,
        100 * avg(if(is_otif > 0, 1, 0)) AS otif_line_pct
    FROM fact_orders
    WHERE is_revenue > 0
), otif AS (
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
), logistics AS (
    SELECT
        count(*) AS shipments,
        100 * avg(if(is_in_full > 0, 1, 0)) AS fill_rate_pct,
        100 * avg(if(is_otif > 0, 1, 0)) AS shipment_otif_pct,
        100 * avg(if(is_late > 0, 1, 0)) AS delay_rate_pct,
        100 * avg(if(is_advance > 0, 1, 0)) AS expedite_pct,
        coalesce(sum(freight_cost), 0) / 1e6 AS freight_m,
        avg(freight_cost) AS cost_per_ship,
        coalesce(sum(co2_kg), 0) / 1000 AS co2_tonnes
    FROM fact_shipments
), inventory AS (
    SELECT
        count(*) AS snapshot_rows,
        100 * avg(if(stockout_flag > 0, 1, 0)) AS stockout_pct,
        avg(on_hand_units / nullif(demand_units, 0)) FILTER (demand_units > 0) AS coverage_ratio,
        coalesce(sum(issues_units), 0) / nullif(avg(on_hand_units), 0) AS turns_proxy,
        coalesce(sum(on_hand_value), 0) / 1e6 AS on_hand_value_m
    FROM fact_inventory
), customers AS (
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
SELECT 'executive' AS section, 'all' AS period, *
FROM (SELECT COLUMNS(*)::DOUBLE FROM executive) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'otif', 'all', *
FROM (SELECT COLUMNS(*)::DOUBLE FROM otif) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'logistics', 'all', *
FROM (SELECT COLUMNS(*)::DOUBLE FROM logistics) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'inventory', 'all', *
FROM (SELECT COLUMNS(*)::DOUBLE FROM inventory) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'customer', 'all', *
FROM (SELECT COLUMNS(*)::DOUBLE FROM customers) UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT
    'growth',
    calendar_year::VARCHAR,
    unnest(['revenue_m', 'profit_m', 'orders', 'delta_m']),
    unnest([revenue_m, profit_m, orders, delta_m])
FROM growth
