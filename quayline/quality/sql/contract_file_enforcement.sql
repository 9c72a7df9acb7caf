WITH judged AS (
    SELECT 'dim_vendor' AS table_name, concat_ws(',',
        CASE WHEN preferred_flag NOT IN (0, 1) THEN 'flag_preferred_flag_01' END,
        CASE WHEN vendor_key IS NULL OR count(*) OVER (PARTITION BY vendor_key) > 1 THEN 'primary_key' END
    ) AS failed_checks
    FROM dim_vendor
    UNION ALL
    SELECT 'dim_customer', concat_ws(',',
        CASE WHEN bill_to_country IS NOT NULL
            AND NOT EXISTS (FROM dim_region r WHERE r.country_name = c.bill_to_country) THEN 'fk_bill_to_country' END,
        CASE WHEN customer_key IS NULL OR count(*) OVER (PARTITION BY customer_key) > 1 THEN 'primary_key' END
    )
    FROM dim_customer c
    UNION ALL
    SELECT 'fact_procurement', concat_ws(',',
        CASE WHEN vendor_key IS NOT NULL
            AND NOT EXISTS (FROM dim_vendor v WHERE v.vendor_key = p.vendor_key) THEN 'fk_vendor_key' END,
        CASE WHEN po_line_key IS NULL OR count(*) OVER (PARTITION BY po_line_key) > 1 THEN 'primary_key' END
    )
    FROM fact_procurement p
    UNION ALL
    SELECT 'fact_shipments', concat_ws(',',
        CASE WHEN carrier_key IS NOT NULL
            AND NOT EXISTS (FROM dim_carrier d WHERE d.carrier_key = s.carrier_key) THEN 'fk_carrier_key' END,
        CASE WHEN customer_key IS NOT NULL
            AND NOT EXISTS (FROM dim_customer d WHERE d.customer_key = s.customer_key) THEN 'fk_customer_key' END,
        CASE WHEN order_id IS NOT NULL
            AND NOT EXISTS (FROM fact_orders o WHERE o.order_id = s.order_id) THEN 'fk_order_id' END,
        CASE WHEN is_advance NOT IN (0, 1) THEN 'flag_is_advance_01' END,
        CASE WHEN is_canceled_ship NOT IN (0, 1) THEN 'flag_is_canceled_ship_01' END,
        CASE WHEN is_in_full NOT IN (0, 1) THEN 'flag_is_in_full_01' END,
        CASE WHEN is_late NOT IN (0, 1) THEN 'flag_is_late_01' END,
        CASE WHEN is_on_time NOT IN (0, 1) THEN 'flag_is_on_time_01' END,
        CASE WHEN is_otif NOT IN (0, 1) THEN 'flag_is_otif_01' END,
        CASE WHEN is_perfect_order NOT IN (0, 1) THEN 'flag_is_perfect_order_01' END,
        CASE WHEN shipment_key IS NULL OR count(*) OVER (PARTITION BY shipment_key) > 1 THEN 'primary_key' END
    )
    FROM fact_shipments s
)
SELECT table_name, failed_checks, count(*) AS row_count FROM judged GROUP BY ALL
