-- The late rate of expedited shipments against the others, adjusted for warehouse.
WITH units AS (
    SELECT coalesce(warehouse_name, 'UNKNOWN') AS stratum, coalesce(is_advance > 0, false)
        AS treated, if(is_late > 0, 1, 0) AS late
    FROM fact_shipments LEFT JOIN dim_warehouse USING (warehouse_key)
), strata AS (
    SELECT
        stratum,
        count(*) FILTER (treated) AS n1,
        count(*) FILTER (NOT treated) AS n0,
        avg(late) FILTER (treated) AS p1,
        avg(late) FILTER (NOT treated) AS p0
    FROM units
    GROUP BY stratum
), used AS (
    SELECT *, p1 - p0 AS rd, 1 / (greatest(p1 * (1 - p1), 1e-8) / n1 + greatest(p0 * (1 - p0), 1e-8) / n0) AS weight
    FROM strata
    WHERE n1 >= 20 AND n0 >= 20
), fit AS (
    SELECT
        count(*) FILTER (treated) AS n_treated,
        count(*) FILTER (NOT treated) AS n_control,
        avg(late) FILTER (treated) AS p_treated,
        avg(late) FILTER (NOT treated) AS p_control,
        p_treated - p_control AS crude_rd,
        (SELECT count(*) FROM used) AS strata_used,
        (SELECT count(*) FROM strata WHERE n1 < 20 OR n0 < 20) AS strata_dropped,
        (SELECT sum(weight * rd) / sum(weight) FROM used) AS adjusted_rd,
        (SELECT 1 / sqrt(sum(weight)) FROM used) AS se
    FROM units
)
SELECT *, adjusted_rd - 1.959963984540054 * se AS ci_low, adjusted_rd + 1.959963984540054 * se AS ci_high
FROM fit
