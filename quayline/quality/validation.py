"""Warehouse validation checks, quality scoring for the order extract, and sanity-check metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import MILLION, is_set, or_zero, percent, row_count, total
from quayline.functions.sales import revenue
from quayline.operators.combine import union_by_name, with_scalars
from quayline.operators.distinct import count_duplicate_rows
from quayline.quality.contracts import count_unmatched_rows
from quayline.sources.reports import Record
from quayline.sources.schemas import get_column_names
from quayline.sources.tables import add_missing_columns

# Minimum revenue, in millions, that does not round to zero on a dashboard with two decimal places.
MIN_REVENUE_M = 0.005
# Order columns in which any null is reported as an incident.
MONITORED_COLUMNS = (
    "order_id",
    "customer_key",
    "product_key",
    "warehouse_key",
    "vendor_key",
    "net_sales",
    "is_otif",
    "is_late",
)


def validate_warehouse(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run the nine warehouse readiness checks and return ``check_name``, ``observed`` and ``passed`` for each."""
    orders_df = tables["fact_orders"]
    revenue_m = revenue() / MILLION
    unmatched_count = F.col("rows")
    negative_line_count = F.count_if(is_set("is_revenue") & (F.col("net_sales") < 0))
    check_groups = (
        (
            orders_df,
            _check_not_empty("orders_positive"),
            _check_flag_in_bounds("otif_bounded", "is_otif"),
            _build_check("exec_kpis_present", revenue_m, revenue_m >= MIN_REVENUE_M),
            _build_check(
                "negative_revenue_lines_informational", negative_line_count, F.lit(True)
            ),
        ),
        (
            tables["fact_shipments"],
            _check_not_empty("shipments_positive"),
            _check_flag_in_bounds("in_full_bounded", "is_in_full"),
        ),
        (tables["fact_inventory"], _check_not_empty("inventory_positive")),
        (
            count_unmatched_rows(orders_df, tables["dim_product"], "product_key"),
            _check_zero("orders_product_fk", unmatched_count),
        ),
        (
            count_unmatched_rows(orders_df, tables["dim_customer"], "customer_key"),
            _check_zero("orders_customer_fk", unmatched_count),
        ),
    )
    return union_by_name(
        df.select(F.array(*checks).alias("checks")) for df, *checks in check_groups
    ).select(F.inline("checks"))


def pass_counts(checks: Sequence[Record]) -> Record:
    """Return the passed and total check counts for a report summary."""
    return {"passed": sum(check["passed"] for check in checks), "total": len(checks)}


def schema_drift(df: DataFrame, table: str) -> Record:
    """Return the columns ``added`` and ``removed`` relative to the table's declared schema."""
    expected_columns = get_column_names(table)
    return {
        "added": [name for name in df.columns if name not in expected_columns],
        "removed": [name for name in expected_columns if name not in df.columns],
    }


def score_order_extract(orders_df: DataFrame, expected_through: date) -> DataFrame:
    """Check the raw order extract for completeness, schema drift, nulls and duplicate keys.

    Every row includes the overall ``score``, the percentage of checks passed. A missing column counts as all null.
    """
    drift = schema_drift(orders_df, "fact_orders")
    df = add_missing_columns(orders_df, "fact_orders")
    lag_days = F.datediff(
        F.lit(expected_through), F.max(F.col("order_ts").cast("date"))
    )
    agg_checks = F.array(
        _build_check("extract_complete", lag_days, lag_days <= 0),
        _check_zero("schema_drift", F.lit(len(drift["added"]) + len(drift["removed"]))),
        *(
            _check_zero(f"null_{name}", or_zero(percent(F.col(name).isNull())))
            for name in MONITORED_COLUMNS
        ),
    )
    duplicate_check_df = count_duplicate_rows(df, "order_line_key").select(
        _check_zero("duplicate_keys", F.col("surplus")).alias("repeats")
    )
    combined_df = with_scalars(df.agg(agg_checks.alias("scanned")), duplicate_check_df)
    checks_df = combined_df.select(
        F.array_append("scanned", F.col("repeats")).alias("checks")
    )
    return checks_df.selectExpr(
        "inline(checks)",
        "100 * size(filter(checks, c -> c.passed)) / size(checks) AS score",
    )


def incidents(checks: Sequence[Record]) -> Record:
    """Summarize a quality snapshot with its score, pass counts and failed checks."""
    failed = [
        {"check": row["check_name"], "observed": row["observed"]}
        for row in checks
        if not row["passed"]
    ]
    return {"score": checks[0]["score"], **pass_counts(checks), "incidents": failed}


def summarize_extracts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute sanity-check metrics for new extracts, with one row per ``table_name`` and ``figure``."""
    metrics_by_table = {
        "fact_orders": {
            **{
                f"{flag}_lines": F.count_if(is_set(f"is_{flag}"))
                for flag in ("revenue", "canceled", "fraud")
            },
            **{
                f"unk_{dim}": F.count_if(F.col(f"{dim}_key") < 0)
                for dim in ("vendor", "warehouse", "product")
            },
        },
        "fact_shipments": {
            "late_shipments": F.count_if(is_set("is_late")),
            "early_shipments": F.count_if(is_set("is_advance")),
            "avg_days_delay": F.avg("days_delay"),
            "otif_pct": percent(is_set("is_otif")),
        },
        "fact_inventory": {
            "negative_on_hand": F.count_if(F.col("on_hand_units") < 0),
            "zero_on_hand": F.count_if(F.col("on_hand_units") == 0),
            "snapshot_days": F.count_distinct("date_key"),
        },
        "fact_procurement": {
            "on_time_receipt_pct": percent(is_set("is_on_time_receipt")),
            "po_spend": total("po_value"),
        },
    }
    return union_by_name(
        tables[table]
        .agg(
            *(
                expr.cast("double").alias(name)
                for name, expr in {"rows": row_count(), **metrics}.items()
            )
        )
        .unpivot(
            [F.lit(table).alias("table_name")], ["rows", *metrics], "figure", "observed"
        )
        for table, metrics in metrics_by_table.items()
    )


def _build_check(name: str, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.cast("double").alias("observed"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )


def _check_zero(name: str, observed: Column) -> Column:
    return _build_check(name, observed, observed == 0)


def _check_not_empty(name: str) -> Column:
    return _build_check(name, row_count(), row_count() > 0)


def _check_flag_in_bounds(name: str, flag: str) -> Column:
    flag_value = is_set(flag).cast("int")
    return _build_check(
        name,
        F.max(flag_value),
        F.min(flag_value).isin(0, 1) & F.max(flag_value).isin(0, 1),
    )
