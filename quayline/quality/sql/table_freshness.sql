-- The lag of each table's newest event behind 15 January 2029.
WITH events AS (
    SELECT 'fact_orders' AS table_name, order_date_key AS date_key FROM fact_orders
    UNION ALL SELECT 'fact_shipments', ship_date_key FROM fact_shipments
    UNION ALL SELECT 'fact_inventory', date_key FROM fact_inventory
    UNION ALL SELECT 'dim_customer', strftime(last_contact_date, '%Y%m%d')::INT FROM dim_customer
    UNION ALL SELECT unnest(['fact_orders', 'fact_shipments', 'fact_inventory', 'dim_customer']), NULL
)
SELECT
    table_name,
    max(try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE) AS max_event_date,
    (DATE '2029-01-15' - max_event_date)::INT AS lag_days,
    4000 AS threshold_days,
    coalesce(lag_days <= 4000, false) AS passed
FROM events
GROUP BY 1
