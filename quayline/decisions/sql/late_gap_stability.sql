-- The warehouse gap refitted without each category.
WITH lines AS (
    SELECT *, if(is_revenue > 0, coalesce(net_sales, 0), 0) AS sales
    FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
), target AS (
    SELECT warehouse_name AS target_warehouse
    FROM lines
    GROUP BY 1
    ORDER BY round(coalesce(sum(sales) FILTER (is_late > 0), 0), 2) DESC, 1 DESC
    LIMIT 1
), units AS (
    SELECT
        coalesce(category_name, 'UNKNOWN') AS stratum,
        warehouse_name = (SELECT target_warehouse FROM target) AS treated,
        max(if(is_late > 0, 1, 0)) OVER (PARTITION BY order_id) AS late
    FROM lines JOIN dim_product USING (product_key)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sales DESC, warehouse_name DESC, stratum DESC) = 1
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
), refits AS (
    SELECT
        *,
        (SELECT sum(weight * rd) / sum(weight) FROM used) AS full_rd,
        (SELECT sum(weight * rd) / sum(weight) FROM used other WHERE other.stratum != u.stratum) AS rd_without
    FROM used u
    WHERE (SELECT count(*) FROM used) >= 2
)
SELECT
    stratum AS category_name,
    n1 AS n_treated,
    n0 AS n_control,
    rd AS stratum_rd,
    weight,
    rd_without,
    abs(rd_without - full_rd) AS shift,
    rd_without * full_rd < 0 AND abs(full_rd) >= 0.01 AS sign_flip
FROM refits
