-- Network-wide shipment rates, freight and emissions.
SELECT
    count(*) AS shipments,
    100 * avg(if(is_in_full > 0, 1, 0)) AS fill_rate_pct,
    100 * avg(if(is_otif > 0, 1, 0)) AS shipment_otif_pct,
    100 * avg(if(is_late > 0, 1, 0)) AS delay_rate_pct,
    100 * avg(if(is_advance > 0, 1, 0)) AS expedite_pct,
    coalesce(sum(freight_cost), 0) / 1e6 AS freight_m,
    avg(freight_cost) AS cost_per_ship,
    coalesce(sum(co2_kg), 0) / 1000 AS co2_tonnes
FROM fact_shipments
