-- Stockouts, coverage, turns and stock value over all snapshots.
SELECT
    count(*) AS snapshot_rows,
    100 * avg(if(stockout_flag > 0, 1, 0)) AS stockout_pct,
    avg(on_hand_units / nullif(demand_units, 0)) FILTER (demand_units > 0) AS coverage_ratio,
    coalesce(sum(issues_units), 0) / nullif(avg(on_hand_units), 0) AS turns_proxy,
    coalesce(sum(on_hand_value), 0) / 1e6 AS on_hand_value_m
FROM fact_inventory
