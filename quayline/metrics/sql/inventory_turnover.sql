-- Stock turns, days of supply and margin return per year and product.
WITH counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), years AS (
    SELECT
        year(day)::INT AS calendar_year,
        product_key,
        dayofyear(make_date(year(min(day)), 12, 31)) AS days,
        avg(stock) AS avg_inventory,
        coalesce(sum(cogs_amount) FILTER (is_revenue > 0), 0) AS cogs,
        coalesce(sum(line_profit) FILTER (is_revenue > 0), 0) AS profit
    FROM (FROM lines UNION ALL BY NAME SELECT day, product_key, sum(on_hand_value) AS stock FROM counts GROUP BY 1, 2)
    WHERE product_key IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    calendar_year, product_key, avg_inventory, cogs,
    if(abs(avg_inventory) >= 1e-9, cogs / avg_inventory, NULL) AS turnover,
    turnover * 365 / days AS annual_turnover,
    annual_turnover / 8 AS turns_vs_target,
    if(abs(cogs / days) >= 1e-9, avg_inventory / (cogs / days), NULL) AS inventory_days,
    inventory_days / 7 AS weeks_of_supply,
    if(abs(avg_inventory) >= 1e-9, profit / avg_inventory, NULL) AS gmroi
FROM years
