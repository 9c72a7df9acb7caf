-- The account of every row offered to staging.
WITH offered AS (
    SELECT
        'fact_orders' AS table_name, order_line_key AS id, landed_at, net_sales AS amount, false AS too_long,
        [gross_sales, net_sales, line_profit, cogs_amount] AS as_14_4,
        [unit_price, discount_amount] AS as_12_4,
        [discount_rate, profit_ratio] AS as_8_4,
        []::DOUBLE[] AS as_12_2
    FROM fact_orders
    UNION ALL
    SELECT
        'fact_shipments', shipment_key, NULL, freight_cost, false,
        [net_sales_amount], [freight_cost, delay_cost, co2_kg], [], [distance_km_proxy]
    FROM fact_shipments
    UNION ALL
    SELECT
        'fact_inventory', inventory_key, NULL, on_hand_value, length(source_class) > 20,
        [*COLUMNS('_(units|value|dos)$')], [], [], []
    FROM fact_inventory
    UNION ALL
    SELECT
        'fact_procurement', po_line_key, NULL, po_value, length(source_class) > 20 OR length(po_number) > 40,
        [ordered_units, received_units, po_value], [], [], []
    FROM fact_procurement
), judged AS (
    SELECT *, coalesce(too_long, false) OR len(flatten([
        [x FOR x IN as_14_4 IF x IS NOT NULL AND try_cast(x AS DECIMAL(14, 4)) IS NULL],
        [x FOR x IN as_12_4 IF x IS NOT NULL AND try_cast(x AS DECIMAL(12, 4)) IS NULL],
        [x FOR x IN as_8_4 IF x IS NOT NULL AND try_cast(x AS DECIMAL(8, 4)) IS NULL],
        [x FOR x IN as_12_2 IF x IS NOT NULL AND try_cast(x AS DECIMAL(12, 2)) IS NULL]
    ])) > 0 AS rejected
    FROM offered
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id, rejected ORDER BY landed_at DESC) AS delivery FROM judged
)
SELECT
    table_name,
    count(id) AS rows_in,
    count(*) FILTER (rejected) AS rows_rejected,
    count(*) FILTER (NOT rejected AND delivery > 1) AS rows_duplicate,
    count(*) FILTER (NOT rejected AND delivery = 1) AS rows_loaded,
    coalesce(sum(try_cast(amount AS DECIMAL(14, 4))) FILTER (NOT rejected AND delivery = 1), 0) AS amount
FROM (SELECT unnest(['fact_orders', 'fact_shipments', 'fact_inventory', 'fact_procurement']) AS table_name)
LEFT JOIN numbered USING (table_name)
GROUP BY 1
