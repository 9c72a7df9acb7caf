-- The recommended action, assembled from the study, the board, the warehouse ranking and the exposure split.
WITH study AS (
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
    ), fit AS (
        SELECT
            (SELECT target_warehouse FROM target) AS target_warehouse,
            count(*) FILTER (treated) AS n_treated,
            count(*) FILTER (NOT treated) AS n_control,
            avg(late) FILTER (treated) AS p_treated,
            avg(late) FILTER (NOT treated) AS p_control,
            (SELECT count(*) FROM used) AS strata_used,
            (SELECT count(*) FROM strata WHERE n1 < 20 OR n0 < 20) AS strata_dropped,
            (SELECT sum(weight * rd) / sum(weight) FROM used) AS adjusted_rd,
            (SELECT 1 / sqrt(sum(weight)) FROM used) AS se
        FROM units
    )
    SELECT *, adjusted_rd - 1.959963984540054 * se AS ci_low, adjusted_rd + 1.959963984540054 * se AS ci_high
    FROM fit
    WHERE target_warehouse IS NOT NULL
), board AS (
    WITH gap AS (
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
            SELECT *, p1 - p0 AS rd, 1 / (greatest(p1 * (1 - p1), 1e-8) / n1 + greatest(p0 * (1 - p0), 1e-8) / n0)
                AS weight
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
            count(*) FILTER (treated) AS n_treated,
            count(*) FILTER (NOT treated) AS n_control,
            avg(late) FILTER (treated) AS p_treated,
            avg(late) FILTER (NOT treated) AS p_control,
            (SELECT count(*) FROM used) AS strata_used,
            (SELECT count(*) FROM strata WHERE n1 < 20 OR n0 < 20) AS strata_dropped,
            (SELECT sum(weight * rd) / sum(weight) FROM used) AS adjusted_rd,
            (SELECT 1 / sqrt(sum(weight)) FROM used) AS se,
            EXISTS (SELECT 1 FROM refits WHERE rd_without * full_rd < 0 AND abs(full_rd) >= 0.01) AS sign_flip
        FROM units
    ), advance AS (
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
            SELECT *, p1 - p0 AS rd, 1 / (greatest(p1 * (1 - p1), 1e-8) / n1 + greatest(p0 * (1 - p0), 1e-8) / n0)
                AS weight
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
            count(*) FILTER (treated) AS n_treated,
            count(*) FILTER (NOT treated) AS n_control,
            avg(late) FILTER (treated) AS p_treated,
            avg(late) FILTER (NOT treated) AS p_control,
            (SELECT count(*) FROM used) AS strata_used,
            (SELECT count(*) FROM strata WHERE n1 < 20 OR n0 < 20) AS strata_dropped,
            (SELECT sum(weight * rd) / sum(weight) FROM used) AS adjusted_rd,
            (SELECT 1 / sqrt(sum(weight)) FROM used) AS se,
            EXISTS (SELECT 1 FROM refits WHERE rd_without * full_rd < 0 AND abs(full_rd) >= 0.01) AS sign_flip
        FROM units
    ), fits AS (
        SELECT
            *,
            adjusted_rd - 1.959963984540054 * se AS ci_low, adjusted_rd + 1.959963984540054 * se AS ci_high,
            least(n_treated, n_control) < 30 AS thin,
            least(greatest(p_control, 0.01), 0.99) AS r,
            nullif(p_treated, 0) / nullif(p_control, 0) AS risk_ratio,
            greatest(risk_ratio, 1 / risk_ratio) AS strength
        FROM (SELECT 'warehouse_late_gap' AS study_id, * FROM gap UNION ALL SELECT 'advance_selection', * FROM advance)
        WHERE strata_used > 0
    )
    SELECT
        study_id,
        adjusted_rd,
        CASE
            WHEN thin THEN 'hold'
            WHEN ci_low > 0.02 THEN 'prioritize'
            WHEN ci_high < -0.02 THEN 'do_not_prioritize'
            ELSE 'hold'
        END AS signal,
        2.801585218112968 * sqrt(r * (1 - r) * (1 / n_treated + 1 / n_control)) AS detectable_effect,
        detectable_effect <= 0.02 AS powered,
        greatest(0, abs(adjusted_rd) - 1.959963984540054 * se) AS nullification_bias,
        risk_ratio,
        strength + sqrt(strength * (strength - 1)) AS e_value,
        sign_flip,
        CASE
            WHEN study_id = 'advance_selection' THEN 'do_not_claim'
            WHEN thin THEN 'hold'
            WHEN signal = 'prioritize' AND sign_flip THEN 'unstable'
            WHEN signal = 'hold' AND NOT powered THEN 'underpowered'
            ELSE signal
        END AS verdict
    FROM fits
), ranking AS (
    WITH lines AS (
        SELECT * FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
    ), listed AS (
        SELECT
            warehouse_name,
            coalesce(sum(net_sales) FILTER (is_revenue > 0 AND is_late > 0), 0) AS late_revenue,
            row_number() OVER (ORDER BY round(late_revenue, 2) DESC, warehouse_name)::INT AS rank,
            100 * avg(if(is_late > 0, 1, 0)) AS late_pct,
            100 * avg(if(is_otif > 0, 1, 0)) AS otif_pct,
            count(DISTINCT order_id) AS orders
        FROM lines
        GROUP BY warehouse_name
    ), outcomes AS (
        SELECT warehouse_name, min(if(is_otif > 0, 1, 0)) AS otif
        FROM lines
        WHERE order_id IS NOT NULL
        GROUP BY warehouse_name, warehouse_key, order_id
    ), tried AS (
        SELECT warehouse_name, count(*) AS n, sum(otif)::BIGINT AS wins, avg(otif) AS p FROM outcomes GROUP BY 1
    )
    SELECT
        warehouse_name, rank, late_revenue, late_pct, otif_pct, orders,
        coalesce(n, 0) AS trials,
        coalesce(wins, 0) AS successes,
        100 * (p + 1.96 ** 2 / (2 * n)
            - 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
            / (1 + 1.96 ** 2 / n) AS otif_low,
        100 * (p + 1.96 ** 2 / (2 * n)
            + 1.96 * sqrt(p * (1 - p) / n + 1.96 ** 2 / (4 * n ** 2)))
            / (1 + 1.96 ** 2 / n) AS otif_high
    FROM listed LEFT JOIN tried USING (warehouse_name)
    WHERE rank <= 12
), split AS (
    WITH lines AS (
        SELECT order_id, warehouse_name, is_late, if(is_revenue > 0, coalesce(net_sales, 0), 0) AS sales
        FROM fact_orders JOIN dim_warehouse USING (warehouse_key)
        WHERE order_id IS NOT NULL
    ), placed AS (
        SELECT
            first(warehouse_name ORDER BY sales DESC, warehouse_name DESC) AS warehouse_name,
            max(if(is_late > 0, 1, 0)) AS late,
            coalesce(sum(sales) FILTER (is_late > 0), 0) AS late_sales
        FROM lines
        GROUP BY order_id
    ), pools AS (
        SELECT warehouse_name, count(*) AS orders, sum(late)::BIGINT AS late_orders, sum(late_sales) AS late_revenue
        FROM placed
        GROUP BY 1
    )
    SELECT
        *,
        (sum(late_orders) OVER () - late_orders) / nullif(sum(orders) OVER () - orders, 0) AS rest_late_rate,
        orders * rest_late_rate * if(late_orders = 0, 0, late_revenue / late_orders) AS volume_dollars,
        late_revenue - volume_dollars AS excess_dollars,
        if(late_revenue = 0, 0 * rest_late_rate, excess_dollars / late_revenue) AS excess_share,
        CASE
            WHEN rest_late_rate IS NULL THEN NULL
            WHEN round(late_revenue, 2) > 0 AND round(late_revenue, 2) = max(round(late_revenue, 2)) OVER ()
                AND abs(excess_share) < 0.1 THEN 'large_not_later'
            WHEN excess_share >= 0.5 THEN 'later'
            ELSE 'mixed'
        END AS reading
    FROM pools
)
SELECT
    if(verdict = 'prioritize', 'investigate', 'hold') AS decision,
    verdict,
    target_warehouse AS warehouse_name,
    100 * study.adjusted_rd AS gap_pp,
    100 * ci_low AS ci_low_pp,
    100 * ci_high AS ci_high_pp,
    ranking.late_revenue,
    volume_dollars,
    excess_dollars,
    'advance_selection' AS refused_study,
    (SELECT signal FROM board WHERE study_id = 'advance_selection') AS refused_signal
FROM (SELECT 'warehouse_late_gap' AS study_id)
LEFT JOIN board USING (study_id)
LEFT JOIN study ON strata_used > 0
LEFT JOIN ranking ON ranking.warehouse_name = target_warehouse
LEFT JOIN split ON split.warehouse_name = target_warehouse
