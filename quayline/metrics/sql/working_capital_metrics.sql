-- Working capital and the cash conversion cycle per month and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), purchases AS (
    SELECT *, try_strptime(if(po_date_key >= 10000000, po_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_procurement
    WHERE day IS NOT NULL
), sales AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        nullif(sum(net_sales) FILTER (is_revenue > 0), 0) / dayofmonth(last_day(min(day))) AS daily_revenue,
        nullif(sum(cogs_amount) FILTER (is_revenue > 0), 0) / dayofmonth(last_day(min(day))) AS daily_cost,
        sum(net_sales) FILTER (status_code = 'PENDING_PAYMENT') AS unpaid
    FROM lines GROUP BY 1, 2
), stock AS (
    SELECT date_trunc('month', day)::DATE AS month_start, warehouse_key, arg_max(total, day)
        AS closing, avg(total) AS mean
    FROM (SELECT day, warehouse_key, sum(on_hand_value) AS total FROM counts GROUP BY 1, 2)
    GROUP BY 1, 2
), buying AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start, warehouse_key,
        sum(po_value) FILTER (last_day(day) - day < 7) AS owed
    FROM purchases GROUP BY 1, 2
), months AS (
    SELECT month_start, warehouse_key, max(COLUMNS(* EXCLUDE (month_start, warehouse_key)))
    FROM (FROM sales UNION ALL BY NAME FROM stock UNION ALL BY NAME FROM buying)
    GROUP BY 1, 2
)
SELECT
    month_start,
    warehouse_key,
    closing AS on_hand_value,
    coalesce(unpaid, 0) AS receivables,
    coalesce(owed, 0) AS payables,
    coalesce(closing, 0) + receivables - payables AS working_capital,
    working_capital / daily_revenue AS working_capital_days,
    mean / daily_cost AS inventory_days,
    receivables / daily_revenue AS dso,
    payables / daily_cost AS dpo,
    coalesce(inventory_days, 0) + coalesce(dso, 0) - coalesce(dpo, 0) AS cash_cycle
FROM months
