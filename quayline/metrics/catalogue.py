"""Metric definitions, grouped by subject area. Each entry is a measure or a formula over other metrics and measures.

Rates and shares are fractions. Most are shares of *orders* with at least one matching line or shipment, so they
differ from the row-level percentages of the same name in ``quayline.kpis``. Scores range from 0 to 100 and treat
null components as 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.core import or_zero, ratio
from quayline.functions.text import format_signed_percent
from quayline.metrics.context import MetricContext, Formula
from quayline.metrics.measures import (
    IDLE_PRODUCTS,
    IDLE_STOCK_VALUE,
    Measure,
    closing_stock,
    count_measure,
    distinct,
    distinct_attribute_count,
    max_member_total,
    median,
    aggregate_over_days,
    sum_measure,
)
from quayline.metrics.model import (
    DISPATCHES,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    PROMISES,
    PURCHASES,
    RETURNS,
    SHIPMENTS,
    VENDOR_MONTHS,
    Fact,
)
from quayline.metrics.periods import Span
from quayline.metrics.variants import growth
from quayline.metrics.vendor_months import sample_variance, vendor_risk

MetricGroup = dict[str, Measure | Formula]

# Planning targets. Meeting a target earns full points for that component of a score.
REVENUE_GROWTH_TARGET = 1.05
MARGIN_TARGET = 0.12
TURNS_TARGET = 8
COST_PER_SHIPMENT_TARGET = 8
CO2_INTENSITY_TARGET = 0.05

# Emission factors in grams of CO2 per tonne-kilometre.
GROUND_EMISSIONS = 60
AIR_EMISSIONS = 600

# Return freight cost as a fraction of the outbound shipment cost.
RETURN_FREIGHT_SHARE = 0.5
# Monetary amounts below this tolerance are treated as floating-point rounding error.
EPSILON = 1e-9

REVENUE = sum_measure(ORDERS, "net_sales", "is_revenue")
REVENUE_ORDERS = distinct(ORDERS, "order_id", "is_revenue")


@dataclass(frozen=True)
class Alias:
    """An alternative name for an existing metric."""

    metric: str

    def __call__(self, m: MetricContext) -> Column:
        return getattr(m, self.metric)


def _metric_ratio(numerator: str, denominator: str) -> Formula:
    return lambda m: ratio(getattr(m, numerator), getattr(m, denominator))


def _mean(fact: Fact, value_expr: str) -> Formula:
    return lambda m: ratio(
        m(sum_measure(fact, value_expr)),
        m(count_measure(fact, f"{value_expr} IS NOT NULL")),
    )


def _row_share(fact: Fact, condition: str) -> Formula:
    return lambda m: ratio(m(count_measure(fact, condition)), m(count_measure(fact)))


def _order_share(fact: Fact, condition: str, picks: str | None = None) -> Formula:
    """Build a formula for the share of orders with at least one row matching ``condition``.

    ``picks`` names the dimension that ``condition`` filters on. The numerator ignores its grouping and filter.
    """
    matching_orders = distinct(fact, "order_id", condition)
    all_orders = distinct(fact, "order_id")
    return lambda m: ratio(
        (m.regardless_of(picks) if picks else m)(matching_orders), m(all_orders)
    )


def _on_time_rate_for_mode(mode: str) -> Formula:
    on_time_orders = distinct(
        SHIPMENTS, "order_id", f"is_on_time AND mode_code = '{mode}'"
    )
    all_orders = distinct(SHIPMENTS, "order_id", f"mode_code = '{mode}'")
    return lambda m: ratio(
        m.regardless_of("mode")(on_time_orders), m.regardless_of("mode")(all_orders)
    )


def _stock_share_of_class(abc_class: str) -> Formula:
    stock_value = closing_stock(
        "on_hand_value", f"abc_class = '{abc_class}'", ("abc_class",)
    )
    return lambda m: ratio(
        or_zero(m.regardless_of("abc_class")(stock_value)), m.inventory_value
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(F.abs(denominator) >= EPSILON, ratio(numerator, denominator))


def _days_outstanding(balance_metric: str, flow_metric: str) -> Formula:
    """Build a formula for days outstanding: the balance divided by the average daily flow."""
    return lambda m: _safe_divide(
        getattr(m, balance_metric), ratio(getattr(m, flow_metric), m.days())
    )


def _attainment(ratio_to_target: Column) -> Column:
    return F.least(or_zero(ratio_to_target), F.lit(1.0))


def _health_score(m: MetricContext) -> Column:
    return (
        30 * or_zero(m.otif_rate)
        + 20 * or_zero(m.perfect_order_rate)
        + 15 * or_zero(m.fill_rate)
        + 15 * _attainment(m.margin / MARGIN_TARGET)
        + 10 * m.service_level
        + 10 * or_zero(m.vendor_sla_rate)
    )


def _vendor_score(m: MetricContext) -> Column:
    return (
        40 * or_zero(m.vendor_reliability)
        + 25 * m.vendor_quality
        + 20 * (1 - m.vendor_risk)
        + 15 * _attainment(m.margin / MARGIN_TARGET)
    )


def _route_score(m: MetricContext) -> Column:
    cost_attainment = _attainment(
        ratio(F.lit(COST_PER_SHIPMENT_TARGET), m.cost_per_shipment)
    )
    return (
        60 * or_zero(m.otif_rate)
        + 25 * (1 - or_zero(m.delay_rate))
        + 15 * cost_attainment
    )


def _sustainability_score(m: MetricContext) -> Column:
    co2_attainment = _attainment(ratio(F.lit(CO2_INTENSITY_TARGET), m.co2_intensity))
    return (
        50 * or_zero(m.ground_share)
        + 30 * co2_attainment
        + 20 * (1 - or_zero(m.expedite_rate))
    )


def _lead_time_variance(m: MetricContext) -> Column:
    return sample_variance(
        m(count_measure(SHIPMENTS, "days_ship_real IS NOT NULL")),
        m(sum_measure(SHIPMENTS, "days_ship_real")),
        m(sum_measure(SHIPMENTS, "CAST(days_ship_real AS BIGINT) * days_ship_real")),
    )


EXECUTIVE: MetricGroup = {
    "revenue": REVENUE,
    "revenue_lines_value": Alias("revenue"),
    "revenue_share": lambda m: ratio(m.revenue, m.overall().revenue),
    "gross_sales": sum_measure(ORDERS, "gross_sales", "is_revenue"),
    "discount": sum_measure(ORDERS, "discount_amount", "is_revenue"),
    "discount_rate": _metric_ratio("discount", "gross_sales"),
    "profit": sum_measure(ORDERS, "line_profit", "is_revenue"),
    "margin": _metric_ratio("profit", "revenue"),
    "cogs": sum_measure(ORDERS, "cogs_amount", "is_revenue"),
    "order_volume": distinct(ORDERS, "order_id"),
    "order_lines": count_measure(ORDERS),
    "units_sold": sum_measure(ORDERS, "quantity", "is_revenue"),
    "aov": lambda m: ratio(m.revenue, m(REVENUE_ORDERS)),
    "asp": _metric_ratio("revenue", "units_sold"),
    "active_customers": distinct(ORDERS, "customer_key", "is_revenue"),
    "revenue_per_customer": _metric_ratio("revenue", "active_customers"),
    "profit_per_order": lambda m: ratio(m.profit, m(REVENUE_ORDERS)),
    "return_value": sum_measure(RETURNS, "return_value"),
    "return_units": sum_measure(RETURNS, "quantity"),
    "return_orders": distinct(RETURNS, "order_id"),
    "fraud_value": sum_measure(ORDERS, "net_sales", "is_fraud"),
    "freight": sum_measure(SHIPMENTS, "freight_cost"),
    "delay_cost": sum_measure(SHIPMENTS, "delay_cost"),
    "cost_to_serve": lambda m: m.discount
    + m.freight
    + m.delay_cost
    + m.return_value
    + m.fraud_value,
    "cost_to_serve_rate": _metric_ratio("cost_to_serve", "revenue"),
    "contribution": lambda m: m.revenue - m.cogs - m.freight,
    "lost_sales": lambda m: m(sum_measure(ORDERS, "net_sales", "is_canceled"))
    + m.fraud_value
    + m.unfilled_value,
    "total_cost": lambda m: m.cogs
    + m.freight
    + m.delay_cost
    + m.return_value
    + m.unfilled_value,
    "receivables": lambda m: m.regardless_of("status")(
        sum_measure(ORDERS, "net_sales", "status_code = 'PENDING_PAYMENT'")
    ),
    "payables": lambda m: m.over(Span.SEVEN_DAYS).po_spend,
    "inventory_value": Alias("on_hand_value"),
    "working_capital": lambda m: or_zero(m.on_hand_value) + m.receivables - m.payables,
    "working_capital_days": _days_outstanding("working_capital", "revenue"),
    "inventory_days": _days_outstanding("avg_inventory", "cogs"),
    "dso": _days_outstanding("receivables", "revenue"),
    "dpo": _days_outstanding("payables", "cogs"),
    "cash_cycle": lambda m: or_zero(m.inventory_days) + or_zero(m.dso) - or_zero(m.dpo),
    "revenue_yoy_rate": growth(Alias("revenue"), months=12),
    "profit_yoy_rate": growth(Alias("profit"), months=12),
    "order_volume_yoy_rate": growth(Alias("order_volume"), months=12),
    "revenue_yoy_label": lambda m: format_signed_percent(m.revenue_yoy_rate),
    "profit_yoy_label": lambda m: format_signed_percent(m.profit_yoy_rate),
    "order_volume_yoy_label": lambda m: format_signed_percent(m.order_volume_yoy_rate),
    "revenue_target": lambda m: REVENUE_GROWTH_TARGET * m.earlier(months=12).revenue,
    "revenue_vs_target": _metric_ratio("revenue", "revenue_target"),
    "at_risk_revenue": sum_measure(
        ORDERS,
        "net_sales",
        "is_revenue AND (is_late OR status_group = 'Exception' OR status_code = 'PENDING_PAYMENT')",
    ),
    "otif_rate": _order_share(SHIPMENTS, "is_otif"),
    "on_time_rate": _order_share(SHIPMENTS, "is_on_time"),
    "perfect_order_rate": _order_share(SHIPMENTS, "is_perfect_order"),
    "fill_rate": lambda m: ratio(
        m.units_sold,
        m.units_sold
        + m.unfilled_units
        + m(sum_measure(ORDERS, "quantity", "is_canceled")),
    ),
    "stockout_rate": _row_share(INVENTORY, "stockout_flag"),
    "vendor_sla_rate": _order_share(ORDERS, "is_on_time"),
    "health_score": _health_score,
}

SUPPLY_CHAIN: MetricGroup = {
    "in_full_rate": _order_share(SHIPMENTS, "is_in_full"),
    "order_fill_rate": Alias("in_full_rate"),
    "line_fill_rate": _row_share(ORDERS, "is_revenue"),
    "perfect_revenue": sum_measure(
        ORDERS, "net_sales", "is_revenue AND is_perfect_order"
    ),
    "stockout_events": count_measure(INVENTORY, "stockout_flag"),
    "service_level": lambda m: 1 - or_zero(m.stockout_rate),
    "turnover": lambda m: _safe_divide(m.cogs, m.avg_inventory),
    "annual_turnover": lambda m: ratio(m.turnover * 365, m.days()),
    "weeks_of_supply": lambda m: m.inventory_days / 7,
    "gmroi": lambda m: _safe_divide(m.profit, m.avg_inventory),
    "backorder_units": closing_stock("backorder_units"),
    "backorder_value": closing_stock("backorder_value"),
    "backorder_rate": lambda m: ratio(
        m.backorder_units, or_zero(m.on_hand_units) + m.backorder_units
    ),
    "lead_time": _mean(SHIPMENTS, "days_ship_real"),
    "lead_time_median": median(SHIPMENTS, "days_ship_real"),
    "lead_time_variance": _lead_time_variance,
    "lead_time_std": lambda m: F.sqrt(m.lead_time_variance),
    "scheduled_lead_time": _mean(SHIPMENTS, "days_ship_scheduled"),
    "lead_time_adherence": Alias("on_time_rate"),
    "order_cycle_time": Alias("lead_time"),
    "late_rate": _order_share(SHIPMENTS, "is_late"),
    "advance_rate": _order_share(SHIPMENTS, "is_advance"),
    "predicted_late_rate": _mean(SHIPMENTS, "CAST(late_delivery_risk AS INT)"),
    "late_line_rate": _row_share(ORDERS, "is_late"),
    "cancel_rate": _order_share(ORDERS, "is_canceled"),
    "on_hold_rate": _order_share(ORDERS, "status_code = 'ON_HOLD'", picks="status"),
    "processing_rate": _order_share(
        ORDERS, "status_code = 'PROCESSING'", picks="status"
    ),
    "backlog": distinct(
        ORDERS,
        "order_id",
        "status_group IN ('Open', 'Exception') AND NOT is_canceled AND NOT is_fraud",
    ),
    "selling_days": aggregate_over_days(
        ORDERS, "sum(IF(is_revenue, quantity, NULL))", "count({0})"
    ),
    "daily_units_mean": aggregate_over_days(
        ORDERS, "sum(IF(is_revenue, quantity, NULL))", "avg({0})"
    ),
    "daily_units_std": aggregate_over_days(
        ORDERS, "sum(IF(is_revenue, quantity, NULL))", "stddev_samp({0})"
    ),
    "demand_cv": _metric_ratio("daily_units_std", "daily_units_mean"),
}

VENDOR: MetricGroup = {
    "vendor_reliability": _order_share(ORDERS, "is_otif"),
    "vendor_otif_rate": Alias("vendor_reliability"),
    "vendor_on_time_rate": Alias("vendor_sla_rate"),
    "vendor_perfect_order_rate": _order_share(ORDERS, "is_perfect_order"),
    "vendor_defect_rate": _order_share(ORDERS, "is_canceled OR is_fraud"),
    "vendor_quality": lambda m: 1 - or_zero(m.vendor_defect_rate),
    "vendor_return_rate": _metric_ratio("return_orders", "order_volume"),
    "vendor_lead_time": _mean(ORDERS, "days_ship_real"),
    "vendor_risk": lambda m: vendor_risk(
        m.late_rate, m.vendor_defect_rate, m.lead_time_std, m.cancel_rate
    ),
    "vendor_score": _vendor_score,
    "vendor_score_rank": lambda m: m.rank(
        lambda ctx: F.round(ctx.vendor_score, 6), among="vendor"
    ),
    "vendor_count": distinct(ORDERS, "vendor_key"),
    "vendor_spend": Alias("revenue"),
    "vendor_po_spend": Alias("po_spend"),
    "top_vendor_share": lambda m: ratio(
        m.across("vendor")(max_member_total(REVENUE, "vendor_key")),
        m.across("vendor").revenue,
    ),
    "preferred_share": lambda m: ratio(
        m(
            sum_measure(
                ORDERS, "net_sales", "is_revenue AND is_preferred", ("is_preferred",)
            )
        ),
        m.revenue,
    ),
    "single_source_share": _row_share(PRODUCTS, "vendor_key IS NOT NULL"),
    "supplier_availability": Alias("service_level"),
    "price_variance": sum_measure(
        PURCHASES,
        "(coalesce(try_divide(po_value, ordered_units), 0) - coalesce(list_price, 0)) * received_units",
        lookups=("list_price",),
    ),
    "receipts_vs_demand": lambda m: ratio(
        m.po_received_units, m(sum_measure(INVENTORY, "demand_units"))
    ),
}

LOGISTICS: MetricGroup = {
    "shipment_volume": distinct(SHIPMENTS, "order_id"),
    "orders_shipped": distinct(DISPATCHES, "order_id"),
    "freight_shipped": sum_measure(DISPATCHES, "freight_cost"),
    "cost_per_shipment": _metric_ratio("freight", "shipment_volume"),
    "cost_per_unit": _metric_ratio("freight", "throughput_units"),
    "distance_km": sum_measure(SHIPMENTS, "distance_km_proxy"),
    "cost_per_km": _metric_ratio("freight", "distance_km"),
    "freight_share_of_sales": _metric_ratio("freight", "revenue"),
    "delay_rate": _order_share(SHIPMENTS, "days_delay > 0"),
    "avg_delay_days": _mean(SHIPMENTS, "greatest(days_delay, 0)"),
    "failed_delivery_rate": _order_share(SHIPMENTS, "is_canceled_ship"),
    "early_delivery_rate": Alias("advance_rate"),
    "avg_transit_days": Alias("lead_time"),
    "lane_on_time_rate": Alias("on_time_rate"),
    "route_score": _route_score,
    "mode_mix": lambda m: ratio(m.shipment_volume, m.across("mode").shipment_volume),
    "same_day_on_time_rate": _on_time_rate_for_mode("SAM"),
    "first_class_on_time_rate": _on_time_rate_for_mode("FIR"),
    "second_class_on_time_rate": _on_time_rate_for_mode("SEC"),
    "standard_class_on_time_rate": _on_time_rate_for_mode("STD"),
    "expedite_rate": _order_share(
        SHIPMENTS, "mode_code IN ('FIR', 'SAM')", picks="mode"
    ),
    "countries_served": distinct_attribute_count(SHIPMENTS, "country_name"),
    "regions_served": distinct_attribute_count(SHIPMENTS, "region_name"),
    "billing_countries": distinct_attribute_count(SHIPMENTS, "bill_to_country"),
}

WAREHOUSING: MetricGroup = {
    "on_hand_value": closing_stock("on_hand_value"),
    "on_hand_units": closing_stock("on_hand_units"),
    "safety_stock_units": closing_stock("safety_stock_units"),
    "reorder_point_units": closing_stock("reorder_point_units"),
    "avg_inventory": aggregate_over_days(INVENTORY, "sum(on_hand_value)", "avg({0})"),
    "unfilled_value": sum_measure(INVENTORY, "unfilled_value"),
    "unfilled_units": sum_measure(INVENTORY, "unfilled_units"),
    "receipts_units": sum_measure(INVENTORY, "receipts_units"),
    "issues_units": sum_measure(INVENTORY, "issues_units"),
    "throughput_units": sum_measure(SHIPMENTS, "unit_count"),
    "throughput_orders": Alias("shipment_volume"),
    "median_daily_volume": aggregate_over_days(
        SHIPMENTS, "count(DISTINCT order_id)", "median({0})"
    ),
    "capacity_strain": lambda m: ratio(
        ratio(m.shipment_volume, m.days()), m.median_daily_volume
    ),
    "utilization": lambda m: ratio(
        m.on_hand_units, m.on_hand_units + 2 * or_zero(m.safety_stock_units)
    ),
    "days_on_hand": Alias("inventory_days"),
    "turns_vs_target": lambda m: m.annual_turnover / TURNS_TARGET,
    "slow_mover_share": _stock_share_of_class("C"),
    "fast_mover_share": _stock_share_of_class("A"),
    "class_a_share": lambda m: ratio(
        m.regardless_of("abc_class")(
            sum_measure(
                ORDERS, "net_sales", "is_revenue AND abc_class = 'A'", ("abc_class",)
            )
        ),
        m.revenue,
    ),
    "dead_products": IDLE_PRODUCTS,
    "dead_stock_share": lambda m: ratio(m(IDLE_STOCK_VALUE), m.inventory_value),
    "inventory_quality": lambda m: 1 - or_zero(m.dead_stock_share),
    "warehouse_otif_rate": Alias("otif_rate"),
    "warehouse_profit": Alias("profit"),
}

RISK: MetricGroup = {
    # Only returns from the order system (source 1) reference an order; counter receipts do not.
    "return_rate": lambda m: ratio(
        m(distinct(RETURNS, "order_id", "source_system_key = 1")), m.order_volume
    ),
    "fraud_rate": _order_share(ORDERS, "is_fraud"),
    "pending_rate": _order_share(
        ORDERS, "status_code = 'PENDING_PAYMENT'", picks="status"
    ),
    "complete_rate": _order_share(
        ORDERS, "status_code IN ('COMPLETE', 'CLOSED')", picks="status"
    ),
    "cash_rate": _order_share(ORDERS, "payment_type = 'CASH'", picks="payment_type"),
    "transfer_rate": _order_share(
        ORDERS, "payment_type = 'TRANSFER'", picks="payment_type"
    ),
    "exception_count": distinct(
        ORDERS, "order_id", "status_group = 'Exception' OR is_late"
    ),
    "exception_rate": _metric_ratio("exception_count", "order_volume"),
    "sla_breaches": distinct(SHIPMENTS, "order_id", "NOT is_on_time"),
    "cost_of_returns": lambda m: (
        m.return_value
        + RETURN_FREIGHT_SHARE * m.return_orders * or_zero(m.cost_per_shipment)
    ),
    "cost_of_stockout": lambda m: m.unfilled_value * (1 + or_zero(m.margin)),
    "total_cost_rate": _metric_ratio("total_cost", "revenue"),
    "customer_otif_rate": Alias("otif_rate"),
}

PROCUREMENT: MetricGroup = {
    "po_spend": sum_measure(PURCHASES, "po_value"),
    "po_value_promised": sum_measure(PROMISES, "po_value"),
    "po_lines": count_measure(PURCHASES),
    "po_count": distinct(PURCHASES, "po_number"),
    "spend_per_po": _metric_ratio("po_spend", "po_count"),
    "po_cycle_time": _mean(PURCHASES, "sla_days"),
    "po_on_time_rate": _row_share(PURCHASES, "is_on_time_receipt"),
    "po_ordered_units": sum_measure(PURCHASES, "ordered_units"),
    "po_received_units": sum_measure(PURCHASES, "received_units"),
    "fill_vs_receipt": Alias("receipts_vs_demand"),
    "vendor_snapshot_reliability": _mean(VENDOR_MONTHS, "reliability"),
    "vendor_snapshot_risk": _mean(VENDOR_MONTHS, "risk"),
}

SUSTAINABILITY: MetricGroup = {
    "co2_kg": sum_measure(SHIPMENTS, "co2_kg"),
    "co2_tonnes": lambda m: m.co2_kg / 1000,
    "co2_per_shipment": _metric_ratio("co2_kg", "shipment_volume"),
    "co2_intensity": _metric_ratio("co2_kg", "revenue"),
    "air_share": _order_share(SHIPMENTS, "mode_code = 'FIR'", picks="mode"),
    "ground_share": _order_share(
        SHIPMENTS, "mode_code IN ('STD', 'SEC')", picks="mode"
    ),
    "sustainability_score": _sustainability_score,
    # Emissions if half of the air shipments went by ground.
    "co2_if_shifted": lambda m: m.co2_kg
    * (1 - 0.5 * (1 - GROUND_EMISSIONS / AIR_EMISSIONS) * or_zero(m.air_share)),
}

METRIC_GROUPS: dict[str, MetricGroup] = {
    "executive": EXECUTIVE,
    "supply_chain": SUPPLY_CHAIN,
    "vendor": VENDOR,
    "logistics": LOGISTICS,
    "warehousing": WAREHOUSING,
    "risk": RISK,
    "procurement": PROCUREMENT,
    "sustainability": SUSTAINABILITY,
}

METRICS: MetricGroup = {
    name: definition
    for group in METRIC_GROUPS.values()
    for name, definition in group.items()
}
