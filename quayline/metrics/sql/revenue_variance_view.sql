-- Monthly net revenue, gross sales and returns against the year before and the revenue target.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), returned_lines AS (
    SELECT *, try_strptime(if(return_date_key >= 10000000, return_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_returns
    WHERE day IS NOT NULL
), months AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS net,
        coalesce(sum(gross_sales) FILTER (is_revenue > 0), 0) AS gross,
        coalesce(sum(return_value), 0) AS returned
    FROM (FROM lines UNION ALL BY NAME SELECT day, return_value FROM returned_lines)
    GROUP BY 1
), bases AS (
    SELECT
        m.month_start,
        unnest(['net', 'gross', 'returns']) AS basis,
        unnest([m.net, m.gross, m.returned]) AS actual,
        unnest([y.net, y.gross, y.returned]) AS earlier,
        coalesce(y.net, 0) AS earlier_net
    FROM months m LEFT JOIN months y ON y.month_start = m.month_start - INTERVAL 1 YEAR
)
SELECT
    month_start,
    basis,
    actual,
    actual - coalesce(earlier, 0) AS delta,
    delta / nullif(earlier, 0) AS delta_rate,
    CASE
        WHEN delta_rate IS NULL THEN '—'
        WHEN round(100 * delta_rate, 1) = 0 THEN '0.0%'
        ELSE printf('%+.1f%%', round(100 * delta_rate, 1))
    END AS delta_label,
    if(basis = 'returns', NULL, 1.05 * earlier_net) AS target,
    CASE
        WHEN basis = 'returns' THEN NULL
        WHEN actual / nullif(target, 0) >= 1 THEN 'On plan'
        WHEN actual / nullif(target, 0) >= 0.9 THEN 'Watch'
        ELSE 'Off plan'
    END AS status
FROM bases
