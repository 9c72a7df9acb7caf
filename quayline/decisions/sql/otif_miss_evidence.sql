WITH dated_shipments AS (
    SELECT *, CASE WHEN order_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_shipments WHERE day IS NOT NULL AND warehouse_key IS NOT NULL
),
late_lines AS (
    SELECT *, CASE WHEN order_date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(order_date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_orders WHERE day IS NOT NULL AND warehouse_key IS NOT NULL AND is_late > 0
),
stock AS (
    SELECT *, CASE WHEN date_key BETWEEN 10000101 AND 99991231
        THEN CAST(try_strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) END AS day
    FROM fact_inventory WHERE day IS NOT NULL AND warehouse_key IS NOT NULL
),
shipped AS (
    SELECT warehouse_key, CAST(date_trunc('week', day) AS DATE) AS week_start, carrier_key, is_advance,
        coalesce(is_late > 0, false) AS late, NOT coalesce(is_in_full > 0, false) AS short
    FROM dated_shipments WHERE NOT coalesce(is_canceled_ship > 0, false)
),
weeks AS (
    SELECT warehouse_key, week_start, count(*) AS shipments,
        count(*) FILTER (late AND NOT short) AS late_only,
        count(*) FILTER (short AND NOT late) AS short_only,
        count(*) FILTER (late AND short) AS late_and_short,
        20 * count(*) FILTER (is_advance > 0) > 3 * count(*) AS freight_review
    FROM shipped GROUP BY ALL
),
carriers AS (
    SELECT warehouse_key, week_start, carrier_name AS worst_carrier
    FROM shipped JOIN dim_carrier USING (carrier_key)
    WHERE late AND carrier_name IS NOT NULL
    GROUP BY warehouse_key, week_start, carrier_name
    QUALIFY row_number() OVER (PARTITION BY warehouse_key, week_start ORDER BY count(*) DESC, carrier_name) = 1
),
counts AS (SELECT warehouse_key, product_key, day, bool_or(stockout_flag > 0) AS ran_out FROM stock GROUP BY ALL),
exposed AS (
    SELECT l.warehouse_key, CAST(date_trunc('week', l.day) AS DATE) AS week_start,
        list_sort(list(DISTINCT l.product_key)) AS products, sum(net_sales) FILTER (is_revenue > 0) AS amount
    FROM late_lines l
    ASOF JOIN counts c ON c.warehouse_key = l.warehouse_key AND c.product_key = l.product_key AND l.day >= c.day
    WHERE ran_out GROUP BY ALL
)
SELECT weeks.*, worst_carrier, coalesce(products, []) AS stockout_products, coalesce(amount, 0) AS exposed_revenue
FROM weeks
LEFT JOIN carriers USING (warehouse_key, week_start)
LEFT JOIN exposed USING (warehouse_key, week_start)
