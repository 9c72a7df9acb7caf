"""Financial exposure from service problems. Amounts are addressable exposure, not losses or guaranteed savings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.decisions.attribution import (
    attribute_orders,
    list_warehouse_names,
    with_warehouse_name,
)
from quayline.functions.core import (
    MILLION,
    round_to_cents,
    is_set,
    or_zero,
    percent_of,
    ratio,
    row_count,
    total,
)
from quayline.functions.sales import late_revenue
from quayline.kpis.logistics import compute_carrier_metrics
from quayline.kpis.service import otif_interval
from quayline.kpis.views import KpiViewCache
from quayline.operators.combine import union_by_name, with_scalars
from quayline.operators.distinct import (
    ID_WORD,
    count_bitmap_ids,
    id_bitmap_agg,
    with_id_bits,
)
from quayline.operators.ranking import top_n

OTIF_TARGET_PCT = 92.0
TOP_WAREHOUSES_LIMIT = 12
TOP_CARRIERS_LIMIT = 8
# Share of late revenue due to an excess late rate: negligible below the first value, dominant at or above the second.
SMALL_EXCESS_THRESHOLD = 0.1
LARGE_EXCESS_THRESHOLD = 0.5
# Fractions of late revenue and expedited freight addressed by the default scenarios.
DEFAULT_LATE_REDUCTION = 0.25
DEFAULT_EXPEDITE_REDUCTION = 0.30


def network_exposure(
    tables: Mapping[str, DataFrame],
    otif_target_pct: float = OTIF_TARGET_PCT,
    compared_years: tuple[int, int] = (2016, 2017),
    shared: KpiViewCache | None = None,
) -> DataFrame:
    """Return a single-row summary of dollar exposure to late orders, delays, expediting, stockouts and churn."""
    shared = shared or KpiViewCache(tables)
    base_revenue, comparison_revenue = (
        F.sum(F.when(F.col("calendar_year") == year, F.col("revenue")))
        for year in compared_years
    )
    sales_metrics = shared.order_tallies().agg(
        *(
            total(name).alias(name)
            for name in ("revenue", "profit", "late_revenue", "late_profit")
        ),
        percent_of(total("late_revenue"), total("revenue")).alias("late_share_pct"),
        ((comparison_revenue - base_revenue) / MILLION).alias("yoy_delta_m"),
    )
    service_metrics = shared.view("kpi_otif").select(
        (otif_target_pct - F.col("otif_pct")).alias("otif_gap_pp"),
        "otif_low",
        "otif_high",
    )
    shipment_metrics = tables["fact_shipments"].agg(
        total("freight_cost").alias("freight"),
        total("delay_cost").alias("delay_cost"),
        _sum_expedited_freight().alias("expedite_freight"),
    )
    inventory_metrics = tables["fact_inventory"].agg(
        total("unfilled_value").alias("unfilled_value")
    )
    churn_metrics = shared.view("kpi_customer").select(
        or_zero(F.expr("customers * avg_ltv * churn_180d_pct / 100")).alias(
            "ltv_at_risk"
        )
    )
    exposure_df = with_scalars(
        sales_metrics,
        service_metrics,
        shipment_metrics,
        inventory_metrics,
        churn_metrics,
    )
    return exposure_df.select(
        *(name for name in exposure_df.columns if name != "yoy_delta_m"), "yoy_delta_m"
    )


def worst_warehouses(
    orders: DataFrame, warehouses: DataFrame, limit: int = TOP_WAREHOUSES_LIMIT
) -> DataFrame:
    """Return the top warehouses by late revenue, with line-level rates and an order-level OTIF confidence interval.

    An order counts as one trial per site where it has lines, and as a success if all of its lines there are OTIF.
    """
    site_aggregates = (
        with_id_bits(orders, "order_id")
        .groupBy("warehouse_key", ID_WORD)
        .agg(
            row_count().alias("lines"),
            F.count_if(is_set("is_late")).alias("late_lines"),
            F.count_if(is_set("is_otif")).alias("otif_lines"),
            late_revenue().alias("late_revenue"),
            F.bit_count(id_bitmap_agg()).alias("trials"),
            F.bit_count(id_bitmap_agg(~is_set("is_otif"))).alias("failures"),
            id_bitmap_agg().alias("orders"),
        )
    )
    additive_cols = (
        "lines",
        "late_lines",
        "otif_lines",
        "late_revenue",
        "trials",
        "failures",
    )
    warehouse_metrics = (
        with_warehouse_name(site_aggregates, warehouses)
        .groupBy("warehouse_name", ID_WORD)
        .agg(
            F.bit_or("orders").alias("orders"),
            *(F.sum(name).alias(name) for name in additive_cols),
        )
        .groupBy("warehouse_name")
        .agg(
            F.sum("late_revenue").alias("late_revenue"),
            percent_of(F.sum("late_lines"), F.sum("lines")).alias("late_pct"),
            percent_of(F.sum("otif_lines"), F.sum("lines")).alias("otif_pct"),
            count_bitmap_ids("orders").alias("orders"),
            total("trials").alias("trials"),
            (total("trials") - total("failures")).alias("successes"),
        )
    )
    top_warehouses = rank_warehouses_by_late_revenue(warehouse_metrics, limit).select(
        "warehouse_name", "rank", *warehouse_metrics.columns[1:]
    )
    return top_warehouses.withColumns(otif_interval("successes", "trials"))


def rank_warehouses_by_late_revenue(
    warehouse_metrics: DataFrame, limit: int = TOP_WAREHOUSES_LIMIT
) -> DataFrame:
    """Return the top ``limit`` rows ranked by ``late_revenue``, breaking ties by ``warehouse_name``."""
    return top_n(
        warehouse_metrics,
        [round_to_cents("late_revenue").desc(), "warehouse_name"],
        limit,
    )


def rank_carriers_by_delay_cost(
    shipments: DataFrame, limit: int = TOP_CARRIERS_LIMIT
) -> DataFrame:
    """Return the top ``limit`` carriers ranked by delay cost."""
    top_carriers = top_n(
        compute_carrier_metrics(shipments),
        [round_to_cents("delay_cost").desc(), "carrier_key"],
        limit,
    )
    return top_carriers.select(
        "carrier_key", "rank", "delay_cost", "freight", "shipments", "late_pct"
    )


def decompose_late_revenue(
    orders: DataFrame, warehouses: DataFrame, warehouse: str | None = None
) -> DataFrame:
    """Decompose each warehouse's late revenue into a volume effect and a late-rate effect.

    ``volume_dollars`` is the expected late revenue at the combined late rate of all other warehouses, and
    ``excess_dollars`` is the remainder. This avoids penalizing a warehouse for its size. If ``warehouse`` is
    given, return only its row.
    """
    warehouse_totals = (
        attribute_orders(with_warehouse_name(orders, warehouses), ["warehouse_name"])
        .groupBy("warehouse_name")
        .agg(
            row_count().alias("orders"),
            F.count_if("late").alias("late_orders"),
            F.sum("late_revenue").alias("late_revenue"),
        )
    )
    global_window = Window.partitionBy()
    exposure = F.col("late_revenue")
    other_late_orders, other_orders = (
        F.sum(name).over(global_window) - F.col(name)
        for name in ("late_orders", "orders")
    )
    has_baseline = F.col("rest_late_rate").isNotNull()
    is_largest = (round_to_cents(exposure) > 0) & (
        round_to_cents(exposure) == F.max(round_to_cents(exposure)).over(global_window)
    )
    classification = (
        F.when(
            is_largest & (F.abs("excess_share") < SMALL_EXCESS_THRESHOLD),
            "large_not_later",
        )
        .when(F.col("excess_share") >= LARGE_EXCESS_THRESHOLD, "later")
        .when(has_baseline, "mixed")
    )
    decomposition_df = (
        warehouse_totals.withColumn(
            "rest_late_rate", ratio(other_late_orders, other_orders)
        )
        .withColumn(
            "volume_dollars",
            F.expr("orders * rest_late_rate") * or_zero(ratio(exposure, "late_orders")),
        )
        .withColumn("excess_dollars", exposure - F.col("volume_dollars"))
        .withColumn(
            "excess_share",
            F.when(has_baseline, or_zero(ratio("excess_dollars", exposure))),
        )
        .withColumn("reading", classification)
    )
    return (
        decomposition_df
        if warehouse is None
        else decomposition_df.where(_build_warehouse_filter(warehouses, warehouse))
    )


def compute_scenario_impact(
    tables: Mapping[str, DataFrame],
    close_late: float = DEFAULT_LATE_REDUCTION,
    cut_expedite: float = DEFAULT_EXPEDITE_REDUCTION,
    warehouse: str | None = None,
) -> DataFrame:
    """Compute the dollar exposure addressed by reducing late revenue or expedited freight by a given fraction.

    Fractions are clamped to [0, 1]. If ``warehouse`` is given, rows for other warehouses are omitted.
    """
    warehouses = tables["dim_warehouse"]
    warehouse_filter = (
        F.col("warehouse_name").isNotNull()
        if warehouse is None
        else _build_warehouse_filter(warehouses, warehouse)
    )
    late_revenue_df = (
        with_warehouse_name(tables["fact_orders"], warehouses, "left")
        .groupBy("warehouse_name")
        .agg(late_revenue().alias("pool"))
    )
    network_scope = F.lit("NETWORK").alias("scope")
    scenarios = (
        (
            "close_late_warehouse",
            close_late,
            late_revenue_df.where(warehouse_filter).withColumnRenamed(
                "warehouse_name", "scope"
            ),
        ),
        (
            "close_late_network",
            close_late,
            late_revenue_df.agg(network_scope, total("pool").alias("pool")),
        ),
        (
            "cut_expedite",
            cut_expedite,
            tables["fact_shipments"].agg(
                network_scope, _sum_expedited_freight().alias("pool")
            ),
        ),
    )
    exposure_df = union_by_name(
        df.select(
            F.lit(name).alias("scenario"),
            "scope",
            _clamp_fraction(fraction).alias("fraction"),
            "pool",
        )
        for name, fraction, df in scenarios
    )
    return exposure_df.withColumn("addressed", F.col("pool") * F.col("fraction"))


def _clamp_fraction(value: float) -> Column:
    return F.lit(min(max(float(value), 0.0), 1.0))


def _build_warehouse_filter(warehouses: DataFrame, name: str) -> Column:
    """Validate ``name`` against the warehouse dimension and return a filter condition for it."""
    valid_names = [
        row.warehouse_name for row in list_warehouse_names(warehouses).collect()
    ]
    if name not in valid_names:
        raise ValueError(
            f"unknown warehouse: {name!r}; choose from {', '.join(valid_names)}"
        )
    return F.col("warehouse_name") == name


def _sum_expedited_freight() -> Column:
    return total("freight_cost", is_set("is_advance"))
