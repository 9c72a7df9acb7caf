-- On-hand units in forty equal bins.
WITH stock AS (
    SELECT on_hand_units AS x FROM fact_inventory WHERE isfinite(on_hand_units)
), ends AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM stock
    HAVING count(*) > 0
), counts AS (
    SELECT least(floor(40 * (x - (SELECT lo FROM ends)) / (SELECT hi - lo FROM ends)), 39) AS bin, count(*) AS n
    FROM stock
    GROUP BY 1
)
SELECT
    b.bin::INT AS bin,
    lo + b.bin * (hi - lo) / 40 AS bin_low,
    lo + (b.bin + 1) * (hi - lo) / 40 AS bin_high,
    coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(40)) AS bin FROM ends) b
LEFT JOIN counts ON counts.bin = b.bin
