"""Shipment and purchasing KPIs. All rates are computed at row level, not order level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import (
    MILLION,
    is_set,
    percent,
    percent_of,
    row_count,
    total,
)


def network_logistics(shipments: DataFrame) -> DataFrame:
    """Return one row with fill, OTIF, delay and expedite rates, freight cost and emissions."""
    return shipments.agg(
        row_count().alias("shipments"),
        percent(is_set("is_in_full")).alias("fill_rate_pct"),
        percent(is_set("is_otif")).alias("shipment_otif_pct"),
        percent(is_set("is_late")).alias("delay_rate_pct"),
        percent(is_set("is_advance")).alias("expedite_pct"),
        (total("freight_cost") / MILLION).alias("freight_m"),
        F.avg("freight_cost").alias("cost_per_ship"),
        (total("co2_kg") / 1000).alias("co2_tonnes"),
    )


def mode_mix(shipments: DataFrame) -> DataFrame:
    """Return the shipment share, late rate and freight cost for each transport mode."""
    mode_metrics = _aggregate_shipments(shipments, "mode_code")
    share = percent_of("shipments", shipments.agg(row_count()).scalar()).alias(
        "share_pct"
    )
    return mode_metrics.select("mode_code", "shipments", share, "late_pct", "freight")


def compute_carrier_metrics(shipments: DataFrame) -> DataFrame:
    """Return the shipment count, late rate, freight cost and delay cost for each carrier."""
    return _aggregate_shipments(
        shipments.where("carrier_key IS NOT NULL"), "carrier_key"
    )


def purchasing_summary(purchases: DataFrame) -> DataFrame:
    """Return one row with the purchase order line count, spend, mean SLA lead time and on-time receipt rate."""
    return purchases.agg(
        row_count().alias("po_lines"),
        (total("po_value") / MILLION).alias("po_spend_m"),
        F.avg("sla_days").alias("avg_sla_days"),
        percent(is_set("is_on_time_receipt")).alias("on_time_receipt_pct"),
    )


def _aggregate_shipments(shipments: DataFrame, group_col: str) -> DataFrame:
    return shipments.groupBy(group_col).agg(
        row_count().alias("shipments"),
        percent(is_set("is_late")).alias("late_pct"),
        total("freight_cost").alias("freight"),
        total("delay_cost").alias("delay_cost"),
    )
