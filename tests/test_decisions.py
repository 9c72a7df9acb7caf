import random
from datetime import date, datetime

import pytest

from quayline.decisions import economics, studies
from quayline.decisions.cards import METRIC_DEFINITIONS, build_action_cards
from quayline.decisions.ledger import Ledger, build_status_history
from quayline.decisions.monitor import find_breaches
from quayline.decisions.policy import recommend_action
from quayline.decisions.service_evidence import build_weekly_evidence
from quayline.operators.stratified import (
    estimate_adjusted_difference,
    summarize_strata,
    with_verdict,
)
from tests.support import by_key, make_df, make_star_tables, table, values


def units(spark, **strata):
    """Build one row per unit from strata given as (treated events, treated units, control events, control units)."""
    rows = []
    for name, (
        treated_events,
        treated_units,
        control_events,
        control_units,
    ) in strata.items():
        rows += [(name, True, unit < treated_events) for unit in range(treated_units)]
        rows += [(name, False, unit < control_events) for unit in range(control_units)]
    return make_df(spark, "stratum string, treated boolean, outcome boolean", rows)


def compute_verdict(spark, **strata):
    return with_verdict(
        estimate_adjusted_difference(summarize_strata(units(spark, **strata)))
    ).first()


def make_network(spark, *order_groups):
    """Build star schema tables from (warehouse key, product key, late orders, total orders, sales per order) tuples."""
    order_lines = [
        {
            "warehouse_key": warehouse,
            "product_key": product,
            "is_late": int(i < late_count),
            "is_revenue": 1,
            "net_sales": sales,
        }
        for warehouse, product, late_count, order_count, sales in order_groups
        for i in range(order_count)
    ]
    shipments = [(1, 1)] * 40 + [(0, 1)] * 10 + [(0, 0)] * 80
    return make_star_tables(
        spark,
        fact_orders=[
            line | {"order_id": order_id} for order_id, line in enumerate(order_lines)
        ],
        fact_shipments=[
            {"is_late": late, "is_advance": expedited, "warehouse_key": 1}
            for late, expedited in shipments
        ],
        dim_warehouse=[
            {"warehouse_key": key, "warehouse_name": name}
            for key, name in ((1, "North"), (2, "South"))
        ],
        dim_product=[{"product_key": 1, "category_name": "Tools"}, {"product_key": 2}],
    )


def test_adjustment_removes_confounding_by_stratum(spark):
    result = compute_verdict(
        spark, hard=(200, 400, 20, 40), easy=(4, 40, 40, 400), thin=(19, 19, 0, 50)
    )
    assert result.crude_rd > 0.2 and result.adjusted_rd == pytest.approx(0)
    assert result.ci_low < 0 < result.ci_high
    assert (result.strata_used, result.strata_dropped, result.nullification_bias) == (
        2,
        1,
        0,
    )
    assert (result.signal, result.powered, result.verdict) == (
        "hold",
        False,
        "underpowered",
    )


@pytest.mark.parametrize(
    ("counts", "verdict"),
    [
        ((200, 500, 100, 500), "prioritize"),
        ((100, 500, 200, 500), "do_not_prioritize"),
        ((25, 25, 0, 500), "hold"),
        ((3000, 10000, 3000, 10000), "hold"),
    ],
)
def test_verdicts(spark, counts, verdict):
    assert compute_verdict(spark, only=counts).verdict == verdict


def test_sensitivity_to_unmeasured_confounding(spark):
    result = compute_verdict(spark, only=(200, 500, 100, 500))
    assert (result.risk_ratio, result.e_value) == pytest.approx((2, 2 + 2**0.5))
    assert result.nullification_bias == pytest.approx(result.ci_low)
    assert result.se == pytest.approx(result.crude_se)
    assert compute_verdict(spark, only=(0, 50, 10, 50)).e_value is None


def test_effect_driven_by_one_stratum_is_unstable(spark):
    result = compute_verdict(spark, large=(240, 400, 80, 400), small=(4, 40, 20, 40))
    assert (
        result.signal,
        result.sign_flip,
        result.verdict,
        result.pivotal_stratum,
    ) == ("prioritize", True, "unstable", "large")


def test_leave_one_out_is_numerically_stable_for_dominant_stratum(spark):
    strata = by_key(
        summarize_strata(
            units(spark, certain=(0, 9000, 0, 9000), other=(11, 23, 7, 29))
        ),
        "stratum",
    )
    assert strata["certain"].rd_without == pytest.approx(11 / 23 - 7 / 29, rel=1e-14)


def test_recommends_investigating_warehouse_with_higher_late_rate_in_every_category(
    spark,
):
    tables = make_network(
        spark,
        (1, 1, 40, 80, 100.0),
        (1, 2, 32, 80, 100.0),
        (2, 1, 8, 80, 10.0),
        (2, 2, 4, 80, 10.0),
    )
    action = recommend_action(tables).first()
    assert (action.decision, action.warehouse_name, action.late_revenue) == (
        "investigate",
        "North",
        7200,
    )
    assert (action.volume_dollars, action.excess_dollars) == pytest.approx((1200, 6000))
    expediting_study = by_key(studies.evaluate_studies(tables), "study_id")[
        "advance_selection"
    ]
    assert (action.refused_signal, expediting_study.verdict) == (
        "prioritize",
        "do_not_claim",
    )


def test_recommends_hold_when_volume_explains_late_revenue(spark):
    tables = make_network(spark, (1, 1, 100, 400, 100.0), (2, 1, 10, 40, 100.0))
    assert recommend_action(tables).first().decision == "hold"
    (north,) = economics.decompose_late_revenue(
        tables["fact_orders"], tables["dim_warehouse"], "North"
    ).collect()
    assert (north.reading, north.excess_dollars) == ("large_not_later", 0)


def test_single_warehouse_has_null_comparison_metrics(spark):
    tables = make_network(spark, (1, 1, 0, 5, 1.0))
    assert (
        tuple(
            economics.decompose_late_revenue(
                tables["fact_orders"], tables["dim_warehouse"]
            ).first()
        )[4:]
        == (None,) * 5
    )
    assert tuple(recommend_action(tables).first())[:9] == ("hold", *[None] * 8)


def test_scenarios_clamp_fractions_and_reject_unknown_warehouses(spark):
    tables = make_network(spark, (1, 1, 2, 5, 10.0), (2, 1, 1, 5, 10.0))
    impact_df = economics.compute_scenario_impact(
        tables, close_late=7, cut_expedite=-1, warehouse="South"
    )
    assert values(impact_df, "scope", "fraction", "addressed") == [
        ("NETWORK", 0, 0),
        ("NETWORK", 1, 30),
        ("South", 1, 10),
    ]
    with pytest.raises(ValueError, match="unknown warehouse"):
        economics.compute_scenario_impact(tables, warehouse="West")


def make_event(event_id, minute, item_id, event_kind, status=None, **fields):
    base_fields = {"event_id": event_id, "event_ts": datetime(2018, 1, 1, 9, minute)}
    return base_fields | {
        "item_id": item_id,
        "event_kind": event_kind,
        "status": status,
        **fields,
    }


EVENTS = [
    make_event(1, 0, "a", "set_status", "done"),
    make_event(2, 1, "a", "add", title="first", note="not kept"),
    make_event(3, 1, "a", "set_status", "accepted", note="monday"),
    make_event(4, 2, "a", "add", title="second"),
    make_event(5, 3, "a", "set_status", "Done"),
    make_event(6, 4, "a", "set_status", "accepted"),
    make_event(7, 0, "b", "set_status", "done"),
    make_event(8, 5, "c", "add", "done"),
    make_event(9, 6, "c", "archive", "done"),
]


def test_status_history_includes_only_valid_events(spark):
    history_df = build_status_history(table(spark, "ledger_events", EVENTS * 2)).where(
        "item_id = 'a'"
    )
    assert values(
        history_df.selectExpr("*", "minute(valid_until) AS until"),
        "step",
        "status",
        "note",
        "until",
    ) == [
        (1, "proposed", None, 1),
        (2, "accepted", "monday", 4),
        (3, "accepted", None, None),
    ]


def test_ledger_merge_handles_out_of_order_events_duplicates_and_interruptions(
    spark, tmp_path, stop_before_commit
):
    # The earliest add event arrives last, which backdates the item and makes a previously rejected status change valid.
    shuffled = random.Random(4).sample(EVENTS[:1] + EVENTS[2:], 8)
    first_df, second_df, third_df = (
        table(spark, "ledger_events", batch)
        for batch in (shuffled[:5], shuffled[3:], EVENTS[1:2])
    )
    ledger = Ledger(spark, str(tmp_path))
    ledger.merge(first_df)
    stop_before_commit("items")
    with pytest.raises(InterruptedError):
        ledger.merge(second_df)
    ledger.merge(second_df)
    ledger.merge(third_df)

    items = values(ledger.items.read(), "item_id", "title", "status", "changes")
    assert items == [("a", "first", "accepted", 2), ("c", None, "proposed", 0)]
    assert values(ledger.refused.read(), "event_id", "refusal") == [
        (1, "before_item_was_added"),
        (4, "already_added"),
        (5, "unknown_status"),
        (7, "item_never_added"),
        (9, "unknown_event_kind"),
    ]


def test_ledger_merge_scans_and_rewrites_only_buckets_with_new_events(
    spark, tmp_path, scans
):
    add_events = [make_event(i, 0, f"item {i}", "add") for i in range(40)]
    Ledger(spark, str(tmp_path), buckets=4).merge(
        table(spark, "ledger_events", add_events)
    )
    ledger = Ledger(spark, str(tmp_path))
    initial_dirs = set(ledger.journal.folders())
    updates = [make_event(99, 1, "item 7", "set_status", "done")]
    for _ in range(2):
        ledger.merge(table(spark, "ledger_events", updates))
    assert (
        len(initial_dirs),
        len(initial_dirs - set(ledger.journal.folders())),
        ledger.items.version(),
    ) == (4, 1, 2)
    assert all("(1 paths)" in scan for scan in scans("journal/data")) and scans(
        "journal/data"
    )
    assert values(ledger.items.read().where("status = 'done'"), "item_id") == ["item 7"]


def test_vendor_breach_requires_two_consecutive_calendar_months(spark):
    on_time_counts = {20161215: 3, 20170115: 3, 20170315: 0, 20170415: 4, 20170532: 0}
    po_lines = [
        {
            "vendor_key": 7,
            "po_date_key": date_key,
            "is_on_time_receipt": i < count or None,
            "po_value": i - 2.0,
        }
        for date_key, count in on_time_counts.items()
        for i in range(5)
    ]
    breaches_df = find_breaches(make_star_tables(spark, fact_procurement=po_lines))
    assert values(
        breaches_df.where("subject = '7'"), "period_start", "value", "breached"
    ) == [
        (date(2016, 12, 1), 0.6, False),
        (date(2017, 1, 1), 0.6, True),
        (date(2017, 3, 1), 0.0, False),
        (date(2017, 4, 1), 0.8, False),
    ]
    assert set(
        values(breaches_df.where("rule = 'preferred_mix'"), "value", "breached")
    ) == {(None, False)}


def test_late_line_stockout_exposure_uses_inventory_as_of_order_date(spark):
    warehouse_fields = {"warehouse_key": 1}
    order_fields = {"warehouse_key": 1, "order_date_key": 20170315}
    snapshots = [(1, 20150115, 1), (2, 20170228, 1), (2, 20170315, None)]
    snapshots += [(3, 20170315, 0), (3, 20170315, 2), (4, 20170316, 1)]
    tables = make_star_tables(
        spark,
        fact_inventory=[
            dict(
                zip(("product_key", "date_key", "stockout_flag"), row),
                **warehouse_fields,
            )
            for row in snapshots
        ],
        fact_orders=[
            {
                **order_fields,
                "product_key": key,
                "is_late": 1,
                "is_revenue": 1,
                "net_sales": 10.0**key,
            }
            for key in range(5)
        ],
        fact_shipments=[
            {**order_fields, "carrier_key": key, "is_late": 1, "is_in_full": key - 1}
            for key in (1, 2, 3, 3)
        ],
        dim_carrier=[
            {"carrier_key": key, "carrier_name": name}
            for key, name in ((1, "A"), (2, "A"), (3, "B"))
        ],
    )
    assert tuple(build_weekly_evidence(tables).first()) == (
        1,
        date(2017, 3, 13),
        4,
        3,
        0,
        1,
        False,
        "A",
        [1, 3],
        1010.0,
    )


def test_action_cards_define_known_metrics_and_reject_unknown_metrics(spark):
    events = [
        make_event(1, 0, "named", "add", metric_id="growth"),
        make_event(2, 1, "named", "add", metric_id="otif"),
        make_event(3, 0, "dollars", "add", dollars_at_stake=0.0),
        make_event(4, 0, "bare", "add"),
        make_event(5, 0, "misspelled", "add", metric_id="OTIF"),
        make_event(6, 0, "never added", "set_status", "done"),
    ]
    cards = by_key(
        build_action_cards(table(spark, "ledger_events", events * 2)), "item_id"
    )
    assert {
        item_id: (card.metric_name, card.refused, bool(card.means))
        for item_id, card in cards.items()
    } == {
        "named": ("calendar revenue", False, True),
        "dollars": ("late-line revenue", False, True),
        "bare": ("OTIF", False, True),
        "misspelled": (None, True, False),
    }
    assert cards["bare"].window_start == cards["bare"].window_end == date(2018, 1, 1)
    assert all(all(definition) for definition in METRIC_DEFINITIONS)
