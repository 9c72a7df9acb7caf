import random
from datetime import date, timedelta
from statistics import median

import pytest

from quayline.metrics import queries, reports
from quayline.metrics.catalogue import METRICS
from quayline.metrics.evaluation import evaluate, evaluate_by_dimension
from quayline.metrics.security import filter_tables_for_user
from quayline.metrics.variants import Pick
from quayline.sources.tables import open_tables
from tests.support import (
    assert_same_rows,
    by_key,
    executed_plan,
    make_star_tables,
    values,
    write_extracts,
)


def to_date_key(day):
    return int(f"{day:%Y%m%d}")


def make_sale(date_key, amount, **fields):
    return {"order_date_key": date_key, "net_sales": amount, "is_revenue": 1, **fields}


def add_months(month_start, months):
    year, month = divmod(month_start.year * 12 + month_start.month - 1 + months, 12)
    return date(year, month + 1, 1)


def variant_date_range(variant, start, months):
    """Return the variant's date range (start inclusive, end exclusive) for a period of whole months."""
    end = add_months(start, months)
    return {
        "current": (start, end),
        "prior_month": (add_months(start, -1), add_months(end, -1)),
        "prior_year": (add_months(start, -12), add_months(end, -12)),
        "ytd": (start.replace(month=1), end),
        "prior_ytd": (date(start.year - 1, 1, 1), add_months(end, -12)),
        "rolling_12m": (add_months(end, -12), end),
        "rolling_13w": (end - timedelta(91), end),
    }[variant]


@pytest.mark.parametrize(
    "spans", [(), ("ytd", "prior_ytd", "rolling_12m", "rolling_13w")], ids=len
)
@pytest.mark.parametrize(("period", "months"), [("month", 1), ("quarter", 3)])
def test_variants_recompute_non_additive_measures(spark, period, months, spans):
    rng = random.Random(5)
    rows = [
        (
            date(2015, 1, 1) + timedelta(rng.randrange(900)),
            rng.randrange(25),
            rng.randrange(9),
        )
        for _ in range(70)
    ]
    tables = make_star_tables(
        spark,
        fact_shipments=[
            {"order_date_key": to_date_key(day), "order_id": id_, "days_ship_real": n}
            for day, id_, n in rows
        ],
        fact_inventory=[
            {"date_key": to_date_key(day), "on_hand_units": n} for day, _, n in rows
        ],
    )
    reference_aggs = {
        "shipment_volume": lambda records: len(
            {order_id for _, order_id, _ in records}
        ),
        "lead_time_median": lambda records: (
            median(n for *_, n in records) if records else None
        ),
        "on_hand_units": lambda records: (
            sum(n for day, _, n in records if day == max(records)[0])
            if records
            else None
        ),
    }
    variants = ("current", "prior_month", "prior_year", *spans)
    specs = {
        f"{metric}_{variant}": Pick(metric, variant)
        for metric in reference_aggs
        for variant in variants
    }

    def expected_row(period_start):
        yield period_start
        for spec in specs.values():
            range_start, range_end = variant_date_range(
                spec.variant, period_start, months
            )
            yield reference_aggs[spec.metric](
                [row for row in rows if range_start <= row[0] < range_end]
            )

    period_starts = {
        date(day.year, day.month - (day.month - 1) % months, 1) for day, *_ in rows
    }
    assert_same_rows(
        evaluate(tables, specs, period=period).collect(),
        map(expected_row, period_starts),
    )


def test_date_range_filters_report_but_not_comparison_periods(spark):
    sales_by_date = {
        20160310: 1.0,
        20160320: 2.0,
        20170105: 4.0,
        20170310: 8.0,
        20170320: 16.0,
        -1: 32.0,
    }
    tables = make_star_tables(
        spark, fact_orders=[make_sale(*entry) for entry in sales_by_date.items()]
    )
    specs = {
        variant: Pick("revenue", variant)
        for variant in ("current", "prior_year", "ytd")
    }
    first_half_of_march = (date(2017, 3, 1), date(2017, 3, 15))
    for period in (None, "day", "week", "month", "year"):
        assert values(
            evaluate(tables, specs, period=period, between=first_half_of_march), *specs
        ) == [(8, 1, 12)]
    assert values(evaluate(tables, specs), *specs) == [(63, 3, 28)]


def test_basis_variant_and_view_compose(spark):
    orders = [
        make_sale(20160105, 100.0, gross_sales=200.0),
        make_sale(20170105, 50.0, gross_sales=60.0),
    ]
    tables = make_star_tables(
        spark, fact_orders=[*orders, make_sale(20170205, 50.0, gross_sales=70.0)]
    )
    specs = {
        "delta": Pick("revenue", "ytd", "gross", "delta"),
        "target": Pick("revenue", "ytd", view="target"),
        "net_status": Pick("revenue", "ytd", view="status"),
        "gross_status": Pick("revenue", "ytd", "gross", "status"),
        "untargeted": Pick("profit", view="status"),
        "label": Pick("revenue_yoy_label", "ytd"),
    }
    february_row = by_key(evaluate(tables, specs, period="month"), "month_start")[
        date(2017, 2, 1)
    ]
    assert tuple(february_row)[1:] == (-70, 105, "Watch", "On plan", None, "0.0%")


@pytest.fixture(scope="module")
def mixed(spark):
    shipments = [(1, "FIR", 1), (2, "STD", 0), (3, "STD", 1), (4, None, 0)]
    return make_star_tables(
        spark,
        fact_orders=[
            make_sale(
                20170105, 10.0, order_id=1, vendor_key=1, product_key=1, is_otif=1
            ),
            make_sale(20170105, 30.0, order_id=2, vendor_key=2, product_key=9),
        ],
        fact_shipments=[
            {
                "order_id": order_id,
                "order_date_key": 20170105,
                "mode_code": mode,
                "is_on_time": is_on_time,
            }
            for order_id, mode, is_on_time in shipments
        ],
        dim_product=[
            {"product_key": 1, "category_name": "Tools", "vendor_key": 1},
            {"product_key": 2},
        ],
    )


def test_filters_match_null_dimension_members(mixed):
    for members, revenue in (
        (["Tools"], 10),
        ([None], 30),
        (["Tools", None], 40),
        ([], 0),
    ):
        assert (
            evaluate(mixed, ["revenue"], filters={"category": members}).first().revenue
            == revenue
        )


def test_unrelated_dimension_does_not_slice_fact_table(mixed):
    by_vendor_df = evaluate(
        mixed, ["on_time_rate"], by=["vendor"], filters={"category": ["Tools"]}
    )
    assert values(by_vendor_df, "vendor_key", "on_time_rate") == [(1, 0.5)]
    assert values(
        evaluate(mixed, ["single_source_share"], period="year"), "single_source_share"
    ) == [0.5]


def test_share_metrics_respect_filters_and_fixed_member_metrics_override_them(mixed):
    metrics = ["mode_mix", "first_class_on_time_rate"]
    by_mode_df = evaluate(mixed, metrics, by=["mode"], filters={"mode": ["STD", None]})
    assert_same_rows(by_mode_df.collect(), [(None, 1 / 3, 1.0), ("STD", 2 / 3, 1.0)])


def test_evaluate_by_dimension_matches_separate_evaluations(mixed):
    metrics = ["revenue_share", "on_time_rate", "vendor_score_rank"]
    dimensions = ["vendor", "category", "mode"]
    expected = [
        (dimension, row[0] and str(row[0]), *row[1:])
        for dimension in dimensions
        for row in evaluate(mixed, metrics, by=[dimension]).collect()
    ]
    assert_same_rows(
        evaluate_by_dimension(mixed, metrics, dimensions).collect(), expected
    )
    assert ("vendor", "1", 0.25, 0.5, 1) in expected


@pytest.mark.parametrize(
    "request_with_typo",
    [
        lambda tables: evaluate(tables, ["revenu"]),
        lambda tables: evaluate(tables, []),
        lambda tables: evaluate(tables, {"x": Pick("revenu", basis="returns")}),
        lambda tables: evaluate(tables, {"x": Pick("revenue", "last_year")}),
        lambda tables: evaluate(tables, ["revenue"], by=["planet"]),
        lambda tables: evaluate(tables, ["revenue"], filters={"planet": ["Earth"]}),
        lambda tables: evaluate(tables, ["revenue"], period="decade"),
        lambda tables: evaluate_by_dimension(tables, ["revenue"], ["planet"]),
    ],
)
def test_unknown_names_raise_value_error(mixed, request_with_typo):
    with pytest.raises(ValueError):
        request_with_typo(mixed)


def test_compatible_measures_share_a_scan(spark, small_dir):
    plan = executed_plan(reports.ORDER_RISK.run(open_tables(spark, small_dir))).split(
        "Initial Plan"
    )[0]
    assert plan.count("FileScan") == 2
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("variant", "first_key"), [("current", 20170305), ("yoy", 20160301)]
)
def test_date_range_is_pushed_down_to_single_scan(
    spark, small_dir, scans, variant, first_key
):
    date_range = (date(2017, 3, 5), date(2017, 3, 31))
    specs = {"figure": Pick("revenue", variant)}
    evaluate(
        open_tables(spark, small_dir), specs, period="month", between=date_range
    ).collect()
    (scan,) = scans("fact_orders")
    assert (
        f"GreaterThanOrEqual(order_date_key,{first_key}), LessThanOrEqual(order_date_key,20170331)"
        in scan
    )


def test_date_range_pushdown_preserves_metric_values(spark, small_dir):
    variants = ("mom", "ytd", "prior_ytd", "rolling_12m", "rolling_13w")
    specs = {
        f"{name}_{variant}": Pick(name, variant)
        for name in ("revenue", "order_volume")
        for variant in variants
    }
    tables = open_tables(spark, small_dir)
    specs = specs | {"risk": "vendor_snapshot_risk", "owed": "payables"}
    actual = evaluate(
        tables, specs, period="month", between=(date(2017, 12, 1), date(2017, 12, 31))
    ).collect()
    assert_same_rows(
        actual,
        evaluate(tables, specs, period="month")
        .where("month_start = '2017-12-01'")
        .collect(),
    )


def test_catalogue_metrics_share_scans(spark, small_dir, scans):
    evaluate(
        open_tables(spark, small_dir),
        sorted(set(METRICS) - {"vendor_score_rank"}),
        ["site"],
        "year",
    ).collect()
    assert (len(scans("fact_orders")), len(scans("fact_shipments"))) == (6, 4)


def test_full_catalogue_matches_metrics_evaluated_in_subsets(spark, small_dir):
    results = by_key(
        queries.metric_catalogue(spark, small_dir),
        "year_start",
        "warehouse_key",
        "metric",
    )
    populated = {
        key[2]
        for key, row in results.items()
        if row.metric_value is not None or row.metric_text is not None
    }
    assert populated == set(METRICS) and len(populated) >= 175
    for metrics in (
        ["revenue_target", "cash_cycle"],
        ["health_score", "dead_stock_share", "vendor_snapshot_risk"],
    ):
        for row in evaluate(
            open_tables(spark, small_dir), metrics, ["site"], "year"
        ).collect():
            assert [
                results[(*row[:2], metric)].metric_value for metric in metrics
            ] == pytest.approx(list(row[2:]))


def test_variants_apply_to_full_catalogue(spark, tmp_path):
    order_lines = [
        {
            "order_id": year,
            "order_date_key": year * 10000 + 301,
            "is_revenue": 1,
            "gross_sales": sales,
            "vendor_key": 1,
        }
        for year, sales in ((2016, 10.0), (2017, 25.0))
    ]
    data_dir = write_extracts(tmp_path, fact_orders=order_lines)
    yoy_df = queries.metric_catalogue(
        spark, data_dir, by=[], variant="yoy", basis="gross"
    )
    results = by_key(yoy_df.where("year(year_start) = 2017"), "metric")
    assert (
        set(results) == set(METRICS)
        and results["revenue_yoy_label"].metric_text is None
    )
    assert [
        results[name].metric_value
        for name in ("revenue", "order_volume", "vendor_score_rank")
    ] == [15, 0, 0]


# The user names are synthetic test data.
@pytest.mark.parametrize(
    ("user", "role", "lines", "counts"),
    [
        ("CHIEF@example.test", None, [1, 2, 3], 2),
        ("site@example.test", None, [1], 1),
        ("both@example.test", None, [1, 2], 1),
        ("both@example.test", "Region_Ops", [2], 0),
        ("torn@example.test", None, [], 0),
        ("guest@example.test", None, [], 0),
        (None, None, [], 0),
    ],
)
def test_row_level_security_filters_tables_by_user_role(
    spark, user, role, lines, counts
):
    def make_warehouse(key, market, **roles):
        grants = [
            {"user_principal_name": f"{name}@example.test", "role_code": code}
            for name, code in roles.items()
        ]
        return {
            "warehouse_key": key,
            "market_code": market,
            "user_grants": [*grants, None],
        }

    manager = "Warehouse_Mgr"
    tables = make_star_tables(
        spark,
        dim_warehouse=[
            make_warehouse(
                1,
                "N",
                chief="Exec_Global",
                site=manager,
                both=manager,
                torn=manager,
                guest="Visitor",
            ),
            make_warehouse(2, "S", both="Region_Ops", torn=manager),
        ],
        fact_orders=[
            {"order_id": 1, "customer_key": 1, "warehouse_key": 1},
            {"order_id": 2, "customer_key": 2, "warehouse_key": 2, "market_code": "S"},
            {"order_id": 3},
        ],
        dim_customer=[{"customer_key": key} for key in (1, 2, 3)],
        dim_product=[{"product_key": 1}],
        request_log=[{"request_id": 1}],
        fact_inventory=[{"warehouse_key": 1}, {"warehouse_key": 2}],
    )
    user_tables = filter_tables_for_user(tables, user, role)
    assert (
        values(user_tables["fact_orders"], "order_id"),
        user_tables["fact_inventory"].count(),
    ) == (lines, counts)
    assert values(user_tables["dim_customer"], "customer_key") == lines
    assert values(user_tables["dim_warehouse"], "warehouse_key") == [
        key for key in lines if key < 3
    ]
    assert (user_tables["dim_product"].count(), user_tables["request_log"].count()) == (
        bool(lines),
        3 in lines,
    )
    assert "user_grants" not in user_tables["dim_warehouse"].columns


def test_vendor_group_score_is_ranked_against_individual_vendors(spark):
    outcomes = [(1, "EU", 1), (2, "EU", 1), (3, "EU", 0), (1, "US", 1), (None, "US", 0)]
    order_lines = [
        {
            "order_id": order_id,
            "vendor_key": vendor_key,
            "market_code": market,
            "is_otif": is_otif,
        }
        for order_id, (vendor_key, market, is_otif) in enumerate(outcomes)
    ]
    tables = make_star_tables(spark, fact_orders=order_lines)
    rank_metric = "vendor_score_rank"
    assert values(evaluate(tables, [rank_metric]), rank_metric) == [2]
    ranks = values(
        evaluate_by_dimension(tables, [rank_metric], ["market", "vendor"]),
        "member",
        rank_metric,
    )
    assert ranks == [(None, None), ("1", 1), ("2", 1), ("3", 2), ("EU", 2), ("US", 2)]
