-- The eight carriers with the highest delay cost.
WITH carriers AS (
    SELECT
        carrier_key,
        count(*) AS shipments,
        100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
        coalesce(sum(freight_cost), 0) AS freight,
        coalesce(sum(delay_cost), 0) AS delay_cost
    FROM fact_shipments
    WHERE carrier_key IS NOT NULL
    GROUP BY carrier_key
)
SELECT
    carrier_key,
    row_number() OVER (ORDER BY round(delay_cost, 2) DESC, carrier_key)::INT AS rank,
    delay_cost, freight, shipments, late_pct
FROM carriers
QUALIFY rank <= 8
