-- Cost to serve, lost sales and total cost per month and warehouse.
WITH lines AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_orders
    WHERE day IS NOT NULL
), shipments AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_shipments
    WHERE day IS NOT NULL
), returned_lines AS (
    SELECT *, try_strptime(if(return_date_key >= 10000000, return_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_returns
    WHERE day IS NOT NULL
), counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
), parts AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start,
        warehouse_key,
        sum(net_sales) FILTER (is_revenue > 0) AS revenue,
        sum(discount_amount) FILTER (is_revenue > 0) AS discount,
        sum(cogs_amount) FILTER (is_revenue > 0) AS cogs,
        sum(line_profit) FILTER (is_revenue > 0) AS profit,
        sum(net_sales) FILTER (is_fraud > 0) AS fraud,
        sum(net_sales) FILTER (is_canceled > 0) AS canceled
    FROM lines GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT
        date_trunc('month', day)::DATE AS month_start, warehouse_key,
        sum(freight_cost) AS freight, sum(delay_cost) AS delay, count(DISTINCT order_id) AS volume
    FROM shipments GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT
        date_trunc('month', day)::DATE AS month_start, warehouse_key,
        sum(return_value) AS returned, count(DISTINCT order_id) AS return_orders
    FROM returned_lines GROUP BY 1, 2
    UNION ALL BY NAME
    SELECT date_trunc('month', day)::DATE AS month_start, warehouse_key, sum(unfilled_value) AS unfilled
    FROM counts GROUP BY 1, 2
), months AS (
    SELECT month_start, warehouse_key, coalesce(max(COLUMNS(* EXCLUDE (month_start, warehouse_key))), 0)
    FROM parts GROUP BY 1, 2
)
SELECT
    month_start,
    warehouse_key,
    revenue,
    discount + freight + delay + returned + fraud AS cost_to_serve,
    cost_to_serve / nullif(revenue, 0) AS cost_to_serve_rate,
    revenue - cogs - freight AS contribution,
    canceled + fraud + unfilled AS lost_sales,
    cogs + freight + delay + returned + unfilled AS total_cost,
    return_orders,
    returned + 0.5 * return_orders * coalesce(freight / nullif(volume, 0), 0) AS cost_of_returns,
    unfilled * (1 + coalesce(profit / nullif(revenue, 0), 0)) AS cost_of_stockout
FROM months
