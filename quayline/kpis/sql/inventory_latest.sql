-- The stock on the newest valid snapshot day.
WITH counts AS (
    SELECT *, try_strptime(if(date_key >= 10000000, date_key, NULL)::VARCHAR, '%Y%m%d')::DATE AS day
    FROM fact_inventory
    WHERE day IS NOT NULL
)
SELECT
    date_key,
    coalesce(sum(on_hand_value), 0) / 1e6 AS on_hand_m,
    coalesce(sum(on_hand_units), 0) AS on_hand_units,
    100 * avg(if(stockout_flag > 0, 1, 0)) AS stockout_pct
FROM counts
WHERE day = (SELECT max(day) FROM counts)
GROUP BY date_key
