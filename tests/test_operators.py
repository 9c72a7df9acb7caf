import math
import random
from statistics import fmean, stdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.functions.distributions import normal_two_tailed_prob
from quayline.kpis.queries import late_sales_welch_test, mode_otif_ab_test
from quayline.operators.combine import join_skewed, join_dimension, with_scalars
from quayline.operators.comparisons import (
    correlations,
    mean_confidence_intervals,
    two_proportion_test,
    welch_test,
)
from quayline.operators.deduplication import (
    latest_per_key,
    find_duplicate_keys,
    deduplicate_within_batches,
)
from quayline.operators.distinct import sums_and_distinct_counts
from quayline.operators.drift import population_stability_index
from quayline.operators.quantiles import exact_percentiles, histogram
from quayline.operators.ranking import (
    dense_rank_descending,
    number_rows,
    top_n_per_group,
)
from quayline.operators.traversal import find_shortest_paths
from tests.support import by_key, executed_plan, make_df, run_sql, values


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate large inputs: disable auto broadcast joins and partition coalescing, and lower AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_row_numbers_are_exact_across_partitions(spark, as_on_a_cluster):
    rng = random.Random(1)
    rows = [
        (row_id, rng.choice(["hot"] * 6 + ["a", "b", None]), rng.randrange(40))
        for row_id in range(900)
    ]
    numbered_df = number_rows(
        make_df(spark, "id int, g string, x int", rows),
        [F.desc("x"), "id"],
        ["g"],
        size="size",
    )
    expected = []
    for group in ("hot", "a", "b", None):
        group_rows = sorted(
            (row for row in rows if row[1] == group), key=lambda row: (-row[2], row[0])
        )
        expected += [
            (row[0], rank, len(group_rows)) for rank, row in enumerate(group_rows, 1)
        ]
    assert values(numbered_df, "id", "rank", "size") == sorted(expected)


def test_dense_ranks_leave_no_gaps(spark, as_on_a_cluster):
    ranked_df = dense_rank_descending(
        make_df(spark, "x double", [(5.0,), (9.0,), (5.0,), (1.0,)]), "x"
    )
    assert values(ranked_df, "x", "rank") == [(1.0, 3), (5.0, 2), (5.0, 2), (9.0, 1)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(1000).withColumn("g", F.lit("hot")), ["g"], [F.desc("id")], 2
    )
    assert values(top_df, "id", "rank") == [(998, 2), (999, 1)]
    assert "Partial" in executed_plan(
        top_n_per_group(
            spark.range(99).selectExpr("id", "id % 3 AS g"), ["g"], ["id"], 2
        )
    )


def test_hot_key_triggers_skew_join(spark, as_on_a_cluster):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 999) AS k", "xxhash64(id) AS x"
    )
    dimension_df = spark.range(999).selectExpr("id AS k", "id * 2 AS attribute")
    assert "skew=true" in executed_plan(
        join_dimension(df, dimension_df, "k", "attribute", how="left")
    )
    assert "skew=true" in executed_plan(join_skewed(df, df.groupBy("k").count(), ["k"]))


def test_scalars_from_empty_dataframe_are_null(spark):
    result_df = with_scalars(
        spark.range(2),
        make_df(spark, "a int, b string", [(1, "x")]),
        make_df(spark, "c int", []),
    )
    assert values(result_df, "id", "a", "b", "c") == [
        (0, 1, "x", None),
        (1, 1, "x", None),
    ]


def test_percentiles_interpolate_like_numpy(spark, as_on_a_cluster):
    rng = random.Random(2)
    percents = [0, 10, 50, 95, 100]
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "many": [float(rng.randrange(50)) for _ in range(333)],
    }
    rows = [
        (name, x)
        for name, xs in groups.items()
        for x in [*xs, None, math.nan, math.inf]
    ]
    actual = by_key(
        exact_percentiles(
            make_df(spark, "g string, x double", rows), "x", percents, ["g"]
        ),
        "g",
        "percent",
    )
    expected = {
        (name, p): np.percentile(xs, p) for name, xs in groups.items() for p in percents
    }
    assert {key: row["value"] for key, row in actual.items()} == pytest.approx(expected)


def test_percentiles_are_exact_with_many_ties(spark, as_on_a_cluster):
    numbers = [*range(60), *[20] * 30, *[59] * 11]
    result_df = exact_percentiles(
        make_df(spark, "x int", zip(numbers)), "x", range(101)
    )
    assert values(result_df, "percent", "value") == list(enumerate(sorted(numbers)))


def test_histogram_is_centred_on_constant_value(spark):
    bins_df = histogram(
        make_df(spark, "x double", [(3.0,), (3.0,), (None,), (math.inf,)]), "x", 2
    )
    assert values(bins_df, *bins_df.columns) == [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)]


def test_welch_test_matches_textbook_example(spark):
    first = [
        27.5,
        21.0,
        19.0,
        23.6,
        17.0,
        17.9,
        16.9,
        20.1,
        21.9,
        22.6,
        23.1,
        19.6,
        19.0,
        21.7,
        21.4,
    ]
    second = [
        27.1,
        22.0,
        20.8,
        23.4,
        23.4,
        23.5,
        25.8,
        22.0,
        24.8,
        20.2,
        21.9,
        22.1,
        22.9,
        20.5,
        24.4,
    ]
    df = make_df(
        spark,
        "x double, a boolean",
        [(x, True) for x in [*first, math.nan]] + [(x, False) for x in second],
    )
    arm = by_key(welch_test(df, "x", {"a": F.col("a"), "b": ~F.col("a")}), "arm")["a"]
    assert (arm.n, arm.significant) == (15, True)
    assert (arm.t_statistic, arm.df, arm.p_value) == pytest.approx(
        (-2.455356, 24.988529, 0.021378), abs=1e-6
    )
    assert arm.ci_high == pytest.approx(
        fmean(first) + 2.144786688 * stdev(first) / math.sqrt(15)
    )
    assert by_key(mean_confidence_intervals(df, "x", ["a"]), "a")[
        True
    ].ci_high == pytest.approx(arm.ci_high)


@pytest.mark.parametrize(
    "rows",
    [[], [(1.0, True), (2.0, False), (3.0, False)], [(0.1, True), (2.0, False)] * 3],
)
def test_welch_test_is_null_for_zero_variance_or_too_few_values(spark, rows):
    arms_df = welch_test(
        make_df(spark, "x double, a boolean", rows),
        "x",
        {"a": F.col("a"), "b": ~F.col("a")},
    )
    assert (
        values(arms_df, "t_statistic", "df", "p_value", "significant")
        == [(None,) * 4] * 2
    )


def test_late_sales_welch_test_matches_direct_calculation(spark, rough_dir):
    stats_sql = "SELECT count(net_sales), avg(net_sales), var_samp(net_sales) FROM fact_orders WHERE is_revenue > 0"
    (late,), (on_time,) = (
        run_sql(rough_dir, f"{stats_sql} AND {flag} > 0")[1]
        for flag in ("is_late", "is_on_time")
    )
    arms = by_key(late_sales_welch_test(spark, rough_dir), "arm")
    assert (arms["late"].n, arms["on_time"].n) == (late[0], on_time[0])
    t = (late[1] - on_time[1]) / math.sqrt(late[2] / late[0] + on_time[2] / on_time[0])
    assert arms["late"].t_statistic == arms["on_time"].t_statistic == pytest.approx(t)


def test_mode_ab_test_matches_direct_calculation(spark, rough_dir):
    _, shipments = run_sql(
        rough_dir,
        "SELECT warehouse_key, mode_code, coalesce(is_otif, 0) > 0 FROM fact_shipments",
    )
    expected = {}
    for site in {row[0] for row in shipments} - {None}:
        a, b = (
            [is_otif for key, mode, is_otif in shipments if (key, mode) == (site, arm)]
            for arm in ("STD", "SEC")
        )
        if a and b:
            std_error = math.sqrt(
                fmean(a + b) * (1 - fmean(a + b)) * (1 / len(a) + 1 / len(b))
            )
            z = (fmean(a) - fmean(b)) / std_error if std_error else 0.0
            expected[site] = pytest.approx(
                (len(a), len(b), fmean(b) - fmean(a), z, normal_two_tailed_prob(z)),
                abs=1e-9,
            )
    actual = by_key(mode_otif_ab_test(spark, rough_dir), "warehouse_key")
    assert {
        site: (row.n_a, row.n_b, row.lift, row.z, row.p_value)
        for site, row in actual.items()
    } == expected


def test_two_proportion_test_is_not_significant_when_all_trials_succeed(spark):
    df = make_df(spark, "a boolean", [(True,), (False,)])
    result = two_proportion_test(df, F.lit(True), F.col("a"), ~F.col("a")).first()
    assert (result.z, result.p_value, result.a_low, result.a_high) == (
        0.0,
        1.0,
        1.0,
        1.0,
    )


def test_correlation_with_constant_is_null(spark):
    df = make_df(
        spark,
        "x double, y double",
        [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (math.nan, 7.0)],
    )
    result_df = correlations(
        df, {"flat": (F.col("x"), F.col("y")), "opposed": (F.col("x"), -2 * F.col("x"))}
    )
    assert values(result_df, *result_df.columns) == [
        ("flat", 3, None),
        ("opposed", 3, pytest.approx(-1)),
    ]


def test_population_stability_index_edge_cases(spark):
    rows = [
        (late, float(n), n + 1e3 * late, 1.0, n if n < 19 else None)
        for late in (False, True)
        for n in range(50)
    ]
    features_df = make_df(
        spark,
        "late boolean, same double, moved double, flat double, scarce double",
        rows,
    )
    actual = by_key(
        population_stability_index(features_df, features_df.columns[1:], F.col("late")),
        "feature",
    )
    assert {name: (row.psi, row.drifted) for name, row in actual.items()} == {
        "same": (0.0, False),
        "moved": (pytest.approx(10 * (0.1 - 1e-6) * math.log(0.1 / 1e-6)), True),
        "flat": (0.0, False),
        "scarce": (None, False),
    }


def test_shortest_paths_break_ties_by_smallest_node_id(spark):
    edges = ["sb", "as", "bc", "ac", "ab", "dc", "de", "ee", "xy"]
    start_nodes_df = make_df(spark, "node_id string", "s")
    paths_df = find_shortest_paths(
        make_df(spark, "source_id string, target_id string", edges), start_nodes_df
    )
    assert values(paths_df, *paths_df.columns) == [
        ("a", 1, "s"),
        ("b", 1, "s"),
        ("c", 2, "a"),
        ("d", 3, "c"),
        ("e", 4, "d"),
        ("s", 0, None),
    ]


@pytest.mark.parametrize("kind", ["bigint", "smallint", "string"])
def test_distinct_ids_are_counted_exactly(spark, kind):
    extremes = [-(2**63), 2**63 - 1, 2**32 + 1] if kind == "bigint" else []
    ids = map(
        str if kind == "string" else int,
        [*extremes, *range(-130, 130), *range(0, 9000, 64)],
    )
    rows = [(index % 2, value) for index, value in enumerate([None, *ids] * 3)]
    df = make_df(
        spark,
        f"g int, id {kind}, n int",
        [(*row, index) for index, row in enumerate(rows)],
    )
    counts_df = sums_and_distinct_counts(
        df, ["g"], "id", {"every": None, "some": F.col("n") < 99}, n=F.sum("n")
    )
    for group, distinct_count, filtered_count, total in counts_df.collect():
        group_rows = [
            (index, value) for index, (g, value) in enumerate(rows) if g == group
        ]
        assert distinct_count == len({value for _, value in group_rows} - {None})
        assert filtered_count == len(
            {value for index, value in group_rows if index < 99} - {None}
        )
        assert total == sum(index for index, _ in group_rows)


@pytest.mark.parametrize("max_broadcast_keys", [0, 100])
def test_keeps_latest_row_per_key_with_or_without_broadcast(spark, max_broadcast_keys):
    df = spark.range(300).selectExpr("id AS version", "IF(id % 3 = 0, -1, id) AS key")
    latest_df = latest_per_key(
        df, "key", "version", find_duplicate_keys(df, "key"), max_broadcast_keys
    )
    assert values(latest_df, "key", "version") == [
        (-1, 297),
        *((key, key) for key in range(300) if key % 3),
    ]
    assert latest_df.columns == df.columns and (
        "Broadcast" in executed_plan(latest_df)
    ) == bool(max_broadcast_keys)


def test_deduplicates_within_batches_without_shuffle(spark):
    deduped_df = deduplicate_within_batches(
        spark.range(0, 900, 1, 2).selectExpr(f"{2**62} + id % 3 AS key"), "key"
    )
    assert values(deduped_df, "key") == [2**62 + key for key in (0, 0, 1, 1, 2, 2)]
    assert "Exchange" not in executed_plan(deduped_df)
