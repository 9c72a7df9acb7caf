-- Shipments and purchases per month under each of their dates.
WITH roles AS (
    SELECT 'ordered' AS role, order_date_key AS date_key, order_id, freight_cost AS amount FROM fact_shipments
    UNION ALL SELECT 'shipped', ship_date_key, order_id, freight_cost FROM fact_shipments
    UNION ALL SELECT 'bought', po_date_key, NULL, po_value FROM fact_procurement
    UNION ALL SELECT 'promised', promised_date_key, NULL, po_value FROM fact_procurement
), dated AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM roles
    WHERE day IS NOT NULL
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    count(DISTINCT order_id) FILTER (role = 'ordered') AS orders_placed,
    coalesce(sum(amount) FILTER (role = 'ordered'), 0) AS freight_placed,
    count(DISTINCT order_id) FILTER (role = 'shipped') AS orders_shipped,
    coalesce(sum(amount) FILTER (role = 'shipped'), 0) AS freight_shipped,
    coalesce(sum(amount) FILTER (role = 'bought'), 0) AS po_value_placed,
    coalesce(sum(amount) FILTER (role = 'promised'), 0) AS po_value_promised
FROM dated
GROUP BY 1
