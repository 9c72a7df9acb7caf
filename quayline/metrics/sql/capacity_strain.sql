-- Each warehouse's mean day in a month against its median day.
WITH shipments AS (
    SELECT *, try_strptime(if(order_date_key >= 10000000, order_date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_shipments
    WHERE day IS NOT NULL
), medians AS (
    SELECT date_trunc('month', day)::DATE AS month_start, warehouse_key, median(volume::DOUBLE) AS median_daily_volume
    FROM (SELECT day, warehouse_key, count(DISTINCT order_id) AS volume FROM shipments GROUP BY 1, 2)
    GROUP BY 1, 2
), months AS (
    SELECT
        date_trunc('month', day)::DATE AS month_start, warehouse_key,
        count(DISTINCT order_id) AS volume, coalesce(sum(unit_count), 0)::BIGINT AS units
    FROM shipments GROUP BY 1, 2
)
SELECT
    m.*,
    median_daily_volume,
    volume / dayofmonth(last_day(m.month_start)) / nullif(median_daily_volume, 0) AS strain
FROM months m
JOIN medians d ON d.month_start = m.month_start AND d.warehouse_key IS NOT DISTINCT FROM m.warehouse_key
