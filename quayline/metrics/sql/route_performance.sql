-- Service, cost and a score for every lane.
SELECT
    warehouse_key,
    region_key,
    mode_code,
    count(DISTINCT order_id) AS volume,
    count(DISTINCT order_id) FILTER (is_otif > 0) / nullif(volume, 0) AS otif_rate,
    count(DISTINCT order_id) FILTER (is_on_time > 0) / nullif(volume, 0) AS on_time_rate,
    count(DISTINCT order_id) FILTER (days_delay > 0) / nullif(volume, 0) AS delay_rate,
    avg(if(days_delay > 0, days_delay, 0)) AS avg_delay_days,
    coalesce(sum(freight_cost), 0) / nullif(volume, 0) AS cost_per_shipment,
    coalesce(sum(freight_cost), 0) / nullif(sum(unit_count), 0) AS cost_per_unit,
    coalesce(sum(freight_cost), 0) / nullif(sum(distance_km_proxy), 0) AS cost_per_km,
    60 * coalesce(otif_rate, 0) + 25 * (1 - coalesce(delay_rate, 0))
        + 15 * least(1, coalesce(8 / nullif(cost_per_shipment, 0), 0)) AS score
FROM fact_shipments
GROUP BY 1, 2, 3
