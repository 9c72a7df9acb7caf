-- The stability index of three demand inputs between the two halves of history.
WITH series AS (
    WITH lines AS (
        SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
        FROM fact_orders
        WHERE day IS NOT NULL
    ), weeks AS (
        SELECT
            category_name,
            date_trunc('week', day)::DATE AS week_start,
            coalesce(sum(quantity), 0)::BIGINT AS units,
            coalesce(sum(net_sales) FILTER (is_revenue > 0), 0) AS revenue,
            count(DISTINCT (warehouse_key, order_id)) FILTER (order_id IS NOT NULL) AS orders
        FROM lines JOIN dim_product USING (product_key)
        WHERE category_name IS NOT NULL
        GROUP BY 1, 2
    )
    SELECT
        *,
        lag(units, 1) OVER series AS lag1,
        lag(units, 2) OVER series AS lag2,
        lag(units, 4) OVER series AS lag4,
        (lag1 + lag2 + lag(units, 3) OVER series + lag4) / 4 AS roll4,
        week(week_start)::INT AS week_of_year,
        month(week_start)::INT AS month_number
    FROM weeks
    WINDOW series AS (PARTITION BY category_name ORDER BY week_start)
    QUALIFY row_number() OVER series > 4
), middle AS (
    SELECT list(DISTINCT week_start ORDER BY week_start)[count(DISTINCT week_start) // 2 + 1] AS week_start FROM series
), observations AS (
    SELECT
        unnest(['units', 'revenue', 'lag1']) AS feature,
        unnest([units, round(revenue, 2), lag1]) AS x,
        week_start > (SELECT week_start FROM middle) AS later
    FROM series
), sides AS (
    SELECT
        feature,
        count(x) FILTER (NOT later) AS n,
        count(x) FILTER (later) AS current_rows,
        list(x ORDER BY x) FILTER (NOT later) AS xs,
        list(x) FILTER (later) AS ys
    FROM (SELECT unnest(['units', 'revenue', 'lag1']) AS feature)
    LEFT JOIN (FROM observations WHERE isfinite(x)) USING (feature)
    GROUP BY 1
), cut AS (
    SELECT *, list_sort(list_distinct([
        xs[p // 10 + 1] + (xs[least(p // 10 + 2, n)] - xs[p // 10 + 1]) * (p % 10 / 10)
        FOR p IN [k * (n - 1) FOR k IN range(11)]
    ])) AS cuts
    FROM sides
), bins AS (
    SELECT
        feature,
        len([v FOR v IN xs IF v >= cuts[b] AND (v < cuts[b + 1] OR (v = cuts[-1] AND b = len(cuts) - 1))]) AS e,
        len([v FOR v IN ys IF v >= cuts[b] AND (v < cuts[b + 1] OR (v = cuts[-1] AND b = len(cuts) - 1))]) AS a
    FROM (SELECT *, unnest(range(1, len(cuts))) AS b FROM cut)
), shares AS (
    SELECT
        feature,
        greatest(e / nullif(sum(e) OVER (PARTITION BY feature), 0), 1e-6) AS e,
        greatest(a / nullif(sum(a) OVER (PARTITION BY feature), 0), 1e-6) AS a
    FROM bins
)
SELECT
    feature,
    n AS reference_rows,
    current_rows,
    CASE WHEN least(n, current_rows) < 20 THEN NULL WHEN len(cuts) < 3 THEN 0 ELSE distance END AS psi,
    coalesce(psi > 0.2, false) AS drifted
FROM cut LEFT JOIN (SELECT feature, sum((a - e) * ln(a / e)) AS distance FROM shares GROUP BY 1) USING (feature)
