-- Spend, punctuality, price variance and receipts against demand per vendor.
WITH vendors AS (
    SELECT
        f.vendor_key,
        count(*) AS po_lines,
        count(DISTINCT po_number) AS po_count,
        coalesce(sum(po_value), 0) AS spend,
        coalesce(sum(ordered_units), 0) AS ordered_units,
        coalesce(sum(received_units), 0) AS received_units,
        spend / nullif(po_count, 0) AS spend_per_po,
        avg(sla_days) AS avg_sla_days,
        avg(if(is_on_time_receipt, 1, 0)) AS on_time_rate,
        sum(
            (coalesce(po_value / nullif(ordered_units, 0), 0) - coalesce(list_price, 0)) * coalesce(received_units, 0)
        ) AS price_variance
    FROM fact_procurement f LEFT JOIN dim_product USING (product_key)
    GROUP BY 1
), demand AS (
    SELECT vendor_key, sum(demand_units) AS units FROM fact_inventory GROUP BY 1
)
SELECT vendors.*, received_units / nullif(demand.units, 0) AS receipts_vs_demand
FROM vendors LEFT JOIN demand ON demand.vendor_key IS NOT DISTINCT FROM vendors.vendor_key
