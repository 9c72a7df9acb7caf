import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from quayline.functions import dates, distributions, text
from quayline.functions.core import clamp, is_finite, is_set
from quayline.functions.intervals import critical_z, wald_interval, wilson_interval
from tests.support import make_df


def evaluate_expression(spark, data_type, inputs, expression):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .collect()
    ]


def test_flags_are_set_when_positive_or_true(spark):
    assert evaluate_expression(spark, "int", [2, 1, 0, -1, None], is_set("x")) == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert evaluate_expression(spark, "boolean", [True, False, None], is_set("x")) == [
        True,
        False,
        False,
    ]


def test_is_finite_and_clamp_propagate_nulls(spark):
    assert evaluate_expression(
        spark, "double", [1.0, math.nan, -math.inf, None], is_finite("x")
    ) == [True, False, False, None]
    assert evaluate_expression(
        spark, "double", [-1.0, 0.5, 2.0, None], clamp(F.col("x"), 0.0, 1.0)
    ) == [0.0, 0.5, 1.0, None]


def test_date_from_key_matches_python_dates(spark):
    def parse_date_key(key):
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if key >= 10_000_000
                else None
            )
        except ValueError:
            return None

    keys = [
        year * 10000 + month_day
        for year in (1000, 1900, 2000, 2016, 2017, 9999)
        for month_day in range(0, 1400)
    ]
    keys += [-1, 0, 2015011, 20159999, -20150101, 120150101, 2**31 - 1, -(2**31)]
    assert evaluate_expression(
        spark, "int", [*keys, None], dates.date_from_key("x")
    ) == [*map(parse_date_key, keys), None]


def test_time_expressions_ignore_session_time_zone(spark):
    # The first timestamp falls in a DST gap, so it does not exist in the session time zone.
    timestamps = [
        datetime(2018, 3, 11, 2, 30, 0, 7),
        datetime(2018, 1, 8),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    expected_weeks = [date(2018, 3, 5), date(2018, 1, 8), date(1969, 12, 29)]
    expected_micros = [1520735400000007, 1515369600000000, -1000000]
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, dates.week_start("x"))
        == expected_weeks
    )
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, dates.epoch_micros("x"))
        == expected_micros
    )


def test_wilson_interval(spark):
    counts_df = make_df(
        spark,
        "wins bigint, n bigint",
        [(26849, 65752), (0, 3), (3, 3), (0, 0), (4 * 10**11, 10**12)],
    )
    typical, no_successes, all_successes, no_trials, large_sample = counts_df.select(
        *wilson_interval("wins", "n", 1.96)
    ).collect()
    assert [round(100 * value, 2) for value in typical] == [40.46, 40.83, 41.21]
    assert (no_successes[0], all_successes[2]) == (0.0, 1.0)
    assert no_successes[2] == pytest.approx(1 - all_successes[0])
    assert tuple(no_trials) == (None, None, None)
    assert tuple(large_sample) == pytest.approx((0.4, 0.4, 0.4), abs=1e-5)


def test_wald_interval_stays_within_bounds(spark):
    low, center, high = (
        make_df(spark, "wins int, n int", [(1, 10)])
        .select(*wald_interval("wins", "n", critical_z()))
        .first()
    )
    assert (low, center, high) == pytest.approx((0.0, 0.1, 0.285938), abs=1e-6)


@pytest.mark.parametrize("t", [0.0, 0.1, 1.0, 1.4, 3.9, 4.1, 50.0, 1e6])
def test_student_t_tail_probabilities_match_closed_forms(t):
    assert distributions.student_two_tailed_prob(t, 1) == pytest.approx(
        2 * math.atan2(1, t) / math.pi, rel=1e-10
    )
    assert distributions.student_two_tailed_prob(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), abs=1e-13
    )


@pytest.mark.parametrize(
    ("df", "tabulated"),
    [
        (1, 12.7062047362),
        (5, 2.5705818356),
        (30, 2.0422724563),
        (1000, 1.9623390808),
        (1e12, 1.9599639845),
    ],
)
def test_student_t_critical_values(df, tabulated):
    assert distributions.find_student_critical_value(df, 0.05) == pytest.approx(
        tabulated, abs=1e-9
    )


@pytest.mark.parametrize("t", [0.5, 2.0, 3.9, 5.5])
@pytest.mark.parametrize("df", [9e4, 2e5, 9e5, 2e6])
def test_student_t_tail_probabilities_converge_to_normal(t, df):
    first_order_correction = (
        math.exp(-t * t / 2) / math.sqrt(2 * math.pi) * (t**3 + t) / (2 * df)
    )
    expected = distributions.normal_two_tailed_prob(t) + first_order_correction
    assert distributions.student_two_tailed_prob(t, df) == pytest.approx(
        expected, rel=1e-5
    )


def test_words_split_on_all_unicode_whitespace(spark):
    input_text = "A" + text.WHITE_SPACE + "Über, a"
    assert evaluate_expression(
        spark, "string", [input_text, " ", None], text.words("x")
    ) == [["a", "über,", "a"], [], []]
    assert evaluate_expression(
        spark, "string", [f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}"], text.strip("x")
    ) == ["a b"]
    assert evaluate_expression(
        spark, "string", ["OTIF-2 otif, Über"], text.search_tokens("x")
    ) == [["otif", "2", "ber"]]


def test_word_boundaries_are_unicode_aware(spark):
    texts = [
        "DROP it",
        "(drop)",
        "dropé",
        "édrop",
        "drop_",
        "\U0001d400drop",
        "\U0001f600drop",
        None,
    ]
    matches = evaluate_expression(
        spark, "string", texts, text.matches("x", r"\bdrop\b")
    )
    assert matches == [True, True, False, False, False, False, True, False]


def test_format_signed_percent(spark):
    labels = evaluate_expression(
        spark,
        "double",
        [0.042, -0.0025, -0.0004, None],
        text.format_signed_percent("x"),
    )
    assert labels == ["+4.2%", "-0.3%", "0.0%", "—"]
