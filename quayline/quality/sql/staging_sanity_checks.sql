-- First-look figures on four facts.
SELECT
    'fact_orders' AS table_name,
    unnest(['rows', 'revenue_lines', 'canceled_lines', 'fraud_lines', 'unk_vendor', 'unk_warehouse', 'unk_product'])
        AS figure,
    unnest([
        count(*), count(*) FILTER (is_revenue > 0), count(*) FILTER (is_canceled > 0), count(*) FILTER (is_fraud > 0),
        count(*) FILTER (vendor_key < 0), count(*) FILTER (warehouse_key < 0), count(*) FILTER (product_key < 0)
    ])::DOUBLE AS observed
FROM fact_orders
UNION ALL
SELECT
    'fact_shipments',
    unnest(['rows', 'late_shipments', 'early_shipments', 'avg_days_delay', 'otif_pct']),
    unnest([
        count(*), count(*) FILTER (is_late > 0), count(*) FILTER (is_advance > 0), avg(days_delay),
        100 * avg(if(is_otif > 0, 1, 0))
    ])
FROM fact_shipments
UNION ALL
SELECT
    'fact_inventory',
    unnest(['rows', 'negative_on_hand', 'zero_on_hand', 'snapshot_days']),
    unnest([
        count(*), count(*) FILTER (on_hand_units < 0), count(*) FILTER (on_hand_units = 0), count(DISTINCT date_key)
    ])
FROM fact_inventory
UNION ALL
SELECT
    'fact_procurement',
    unnest(['rows', 'on_time_receipt_pct', 'po_spend']),
    unnest([count(*), 100 * avg(if(is_on_time_receipt, 1, 0)), coalesce(sum(po_value), 0)])
FROM fact_procurement
