"""Decision queries over a directory of extracts. Queries that persist results write them under ``out_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.decisions import (
    cards,
    economics,
    ledger,
    monitor,
    policy,
    service_evidence,
    studies,
)
from quayline.sources.reports import write_snapshot
from quayline.sources.tables import open_tables, read_table
from quayline.sources.workspace import resolve_output_dir

_ARM_COLUMNS = ("n_treated", "n_control", "p_treated", "p_control")
_ESTIMATE_COLUMNS = (
    "strata_used",
    "strata_dropped",
    "adjusted_rd",
    "se",
    "ci_low",
    "ci_high",
)


def warehouse_late_gap_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the late rate of the top warehouse by late revenue with the rest, adjusted for product mix."""
    estimate_df = studies.estimate_warehouse_gap(open_tables(spark, data_dir))
    return estimate_df.where("target_warehouse IS NOT NULL").select(
        "target_warehouse", *_ARM_COLUMNS, *_ESTIMATE_COLUMNS
    )


def late_gap_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-out analysis to check whether a single product category drives the warehouse gap."""
    strata_df = studies.build_warehouse_gap_strata(open_tables(spark, data_dir)).where(
        "rd_without IS NOT NULL"
    )
    return strata_df.withColumnRenamed("stratum", "category_name").select(
        "category_name",
        "n_treated",
        "n_control",
        "stratum_rd",
        "weight",
        "rd_without",
        "shift",
        "sign_flip",
    )


def advance_selection_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the late rates of expedited and non-expedited shipments, stratified by warehouse."""
    return studies.estimate_expedite_gap(open_tables(spark, data_dir)).select(
        *_ARM_COLUMNS, "crude_rd", *_ESTIMATE_COLUMNS
    )


def study_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's verdict, statistical power, sensitivity to unmeasured confounding and stability."""
    return studies.evaluate_studies(open_tables(spark, data_dir)).select(
        "study_id",
        "adjusted_rd",
        "signal",
        "detectable_effect",
        "powered",
        "nullification_bias",
        "risk_ratio",
        "e_value",
        "sign_flip",
        "verdict",
    )


def value_at_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's service, logistics, inventory and customer risk exposure in dollars."""
    return economics.network_exposure(open_tables(spark, data_dir))


def warehouse_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 warehouses by late revenue."""
    tables = open_tables(spark, data_dir)
    return economics.worst_warehouses(tables["fact_orders"], tables["dim_warehouse"])


def carrier_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 8 carriers by delay cost."""
    return economics.rank_carriers_by_delay_cost(
        read_table(spark, data_dir, "fact_shipments")
    )


def exposure_split(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Decompose late revenue into volume and late-rate effects, for all warehouses or only ``warehouse``."""
    tables = open_tables(spark, data_dir)
    return economics.decompose_late_revenue(
        tables["fact_orders"], tables["dim_warehouse"], warehouse
    )


def what_if_pools(
    spark: SparkSession,
    data_dir: str,
    close_late: float = economics.DEFAULT_LATE_REDUCTION,
    cut_expedite: float = economics.DEFAULT_EXPEDITE_REDUCTION,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the dollar amounts addressed by reducing late revenue or expedited freight by the given fractions."""
    return economics.compute_scenario_impact(
        open_tables(spark, data_dir), close_late, cut_expedite, warehouse
    )


def next_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single recommended action with its supporting evidence."""
    return policy.recommend_action(open_tables(spark, data_dir))


def policy_breach_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check purchasing, freight and returns against operating policy thresholds and flag every breach."""
    return monitor.find_breaches(open_tables(spark, data_dir))


def otif_miss_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late and short shipment counts, the worst carrier and late-order stockouts per warehouse and week."""
    return service_evidence.build_weekly_evidence(open_tables(spark, data_dir))


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = ledger.DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Upsert incoming events into the persisted ledger of recommended actions and return its items."""
    action_ledger = ledger.Ledger(
        spark, resolve_output_dir(spark, "ledger", out_dir), buckets
    )
    action_ledger.merge(read_table(spark, data_dir, "ledger_events"))
    return action_ledger.items.read()


def ledger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chronological status history of each recommended action."""
    return ledger.build_status_history(read_table(spark, data_dir, "ledger_events"))


def action_metric_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return each action's metric definition. Only the written cards include the extract's time window."""
    cards_df = cards.build_action_cards(read_table(spark, data_dir, "ledger_events"))
    snapshot_df = write_snapshot(
        cards_df, resolve_output_dir(spark, "action_metric_cards", out_dir)
    )
    return snapshot_df.drop("window_start", "window_end")
