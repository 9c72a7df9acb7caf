-- What cleaning changes in each table.
WITH flagged AS (
    SELECT 'fact_orders' AS table_name, [*COLUMNS('^is_')]::INT[] AS flags, false AS blank FROM fact_orders
    UNION ALL SELECT 'fact_shipments', [*COLUMNS('^is_')], false FROM fact_shipments
    UNION ALL SELECT 'fact_inventory', [stockout_flag], false FROM fact_inventory
    UNION ALL SELECT 'fact_procurement', [is_on_time_receipt::INT], false FROM fact_procurement
    UNION ALL SELECT 'fact_returns', [is_fraud::INT, is_canceled::INT], false FROM fact_returns
    UNION ALL SELECT 'dim_product', [preferred_flag, is_active], false FROM dim_product
    UNION ALL SELECT 'dim_customer', [], cell IS NULL
    FROM (SELECT coalesce(UNPACK(COLUMNS(*)::VARCHAR)) AS cell FROM dim_customer)
    UNION ALL SELECT 'dim_warehouse', [], cell IS NULL
    FROM (SELECT coalesce(UNPACK(COLUMNS(*)::VARCHAR)) AS cell FROM dim_warehouse)
), extracts (table_name, flag_columns) AS (
    VALUES
        ('fact_orders', 7), ('fact_shipments', 7), ('fact_inventory', 1), ('fact_procurement', 1),
        ('fact_returns', 2), ('dim_product', 2), ('dim_customer', 0), ('dim_warehouse', 0)
)
SELECT
    table_name,
    count(blank) AS rows_in,
    count(*) FILTER (NOT blank) AS rows_out,
    flag_columns::BIGINT AS flag_columns,
    coalesce(sum(len([f FOR f IN flags IF f IS NULL OR f < 0 OR f > 1])), 0)::BIGINT AS flags_repaired,
    coalesce(sum(len([f FOR f IN flags IF f > 0])), 0)::BIGINT AS flags_set
FROM extracts LEFT JOIN flagged USING (table_name)
GROUP BY ALL
