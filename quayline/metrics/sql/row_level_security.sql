-- What each user sees in each role.
WITH grants AS (
    SELECT warehouse_key, market_code, unnest(user_grants, recursive := true) FROM dim_warehouse
), users AS (
    SELECT
        lower(user_principal_name) AS user_name,
        role_code,
        if(count(DISTINCT warehouse_key) = 1, max(warehouse_key), NULL) AS own_warehouse,
        if(count(DISTINCT market_code) = 1, max(market_code), NULL) AS own_market
    FROM grants
    WHERE user_principal_name IS NOT NULL AND role_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    user_name,
    role_code,
    count(order_line_key) AS visible_lines,
    count(DISTINCT order_id) AS orders,
    coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue
FROM users
LEFT JOIN fact_orders
    ON role_code IN ('Exec_Global', 'Finance_Global', 'Procurement', 'Analyst_Read')
    OR (role_code = 'Warehouse_Mgr' AND warehouse_key = own_warehouse)
    OR (role_code = 'Region_Ops' AND market_code = own_market)
GROUP BY 1, 2
