"""Standard report definitions for the metric layer. Each declares its metrics, dimensions and period."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero
from quayline.functions.text import format_signed_percent
from quayline.metrics.catalogue import METRIC_GROUPS
from quayline.metrics.context import Formula
from quayline.metrics.evaluation import Filters, evaluate
from quayline.metrics.glossary import describe
from quayline.metrics.variants import BASES, VARIANCE_VIEWS, Pick
from quayline.sources.literals import literal_frame

# Inclusive (start, end) date range of a report.
Days = tuple[date, date]


@dataclass(frozen=True)
class Report:
    """A report definition.

    ``columns`` holds metric names or (alias, metric or formula) pairs. ``keep`` is a SQL filter on the result.
    """

    columns: Sequence[str | tuple[str, str | Formula]]
    by: Sequence[str] = ("site",)
    period: str | None = "month"
    keep: str = "true"

    def run(
        self,
        tables: Mapping[str, DataFrame],
        filters: Filters | None = None,
        between: Days | None = None,
    ) -> DataFrame:
        metrics = dict(
            (column, column) if isinstance(column, str) else column
            for column in self.columns
        )
        return evaluate(tables, metrics, self.by, self.period, filters, between).where(
            self.keep
        )


SALES = Report(
    [
        "order_lines",
        "order_volume",
        "revenue",
        "gross_sales",
        "discount",
        "profit",
        "cogs",
        "units_sold",
        "active_customers",
        "discount_rate",
        "margin",
        "aov",
        "profit_per_order",
        "asp",
        "revenue_per_customer",
        "perfect_revenue",
        "line_fill_rate",
    ]
)

COST_TO_SERVE = Report(
    [
        "revenue",
        "cost_to_serve",
        "cost_to_serve_rate",
        "contribution",
        "lost_sales",
        "total_cost",
        "return_orders",
        "cost_of_returns",
        "cost_of_stockout",
    ]
)

WORKING_CAPITAL = Report(
    [
        "on_hand_value",
        "receivables",
        "payables",
        "working_capital",
        "working_capital_days",
        "inventory_days",
        "dso",
        "dpo",
        "cash_cycle",
    ]
)

ORDER_RISK = Report(
    [
        "order_volume",
        "cancel_rate",
        "fraud_rate",
        "on_hold_rate",
        "processing_rate",
        "pending_rate",
        "complete_rate",
        "cash_rate",
        "transfer_rate",
        "exception_rate",
        "return_rate",
        "backlog",
        "at_risk_revenue",
    ]
)

HEALTH = Report(
    [
        "otif_rate",
        ("perfect_rate", "perfect_order_rate"),
        ("sla_rate", "vendor_sla_rate"),
        "fill_rate",
        "margin",
        "stockout_rate",
        ("score", "health_score"),
    ]
)

REVENUE_OVER_TIME = Report(
    [
        "revenue",
        *(
            (variant, Pick("revenue", variant))
            for variant in ("prior_month", "mom", "mom_rate", "yoy", "yoy_rate")
        ),
        *(
            (variant, Pick("revenue", variant))
            for variant in ("ytd", "prior_ytd", "ytd_rate")
        ),
        *(
            (variant, Pick("revenue", variant))
            for variant in ("rolling_12m", "rolling_13w")
        ),
    ]
)

CUSTOMERS_OVER_TIME = Report(
    [
        ("active", "active_customers"),
        *(
            (variant, Pick("active_customers", variant))
            for variant in (
                "prior_month",
                "prior_year",
                "ytd",
                "prior_ytd",
                "rolling_12m",
                "rolling_13w",
            )
        ),
    ],
    by=["market"],
)

DELIVERY_SERVICE = Report(
    [
        ("volume", "shipment_volume"),
        "otif_rate",
        "on_time_rate",
        "in_full_rate",
        ("perfect_rate", "perfect_order_rate"),
        "late_rate",
        "advance_rate",
        ("failed_rate", "failed_delivery_rate"),
        "sla_breaches",
        ("lead_mean", "lead_time"),
        ("lead_median", "lead_time_median"),
        ("lead_variance", "lead_time_variance"),
        ("lead_std", "lead_time_std"),
        ("scheduled_mean", "scheduled_lead_time"),
        "predicted_late_rate",
    ]
)

ROUTES = Report(
    [
        ("volume", "shipment_volume"),
        "otif_rate",
        "on_time_rate",
        "delay_rate",
        "avg_delay_days",
        "cost_per_shipment",
        "cost_per_unit",
        "cost_per_km",
        ("score", "route_score"),
    ],
    by=["site", "region", "mode"],
    period=None,
)

SUSTAINABILITY = Report(
    [
        "co2_kg",
        "co2_per_shipment",
        ("intensity", "co2_intensity"),
        "air_share",
        "ground_share",
        ("expedite_share", "expedite_rate"),
        ("score", "sustainability_score"),
        "co2_if_shifted",
    ]
)

CAPACITY = Report(
    [
        ("volume", "shipment_volume"),
        ("units", "throughput_units"),
        "median_daily_volume",
        ("strain", "capacity_strain"),
    ]
)

DATE_ROLES = Report(
    [
        ("orders_placed", "shipment_volume"),
        ("freight_placed", "freight"),
        "orders_shipped",
        "freight_shipped",
        ("po_value_placed", "po_spend"),
        "po_value_promised",
    ],
    by=[],
)

INVENTORY_POSITION = Report(
    [
        "on_hand_units",
        "on_hand_value",
        "backorder_units",
        "backorder_value",
        "safety_stock_units",
        "reorder_point_units",
        "receipts_units",
        "issues_units",
        "backorder_rate",
        "utilization",
        "stockout_events",
    ]
)

TURNOVER = Report(
    [
        "avg_inventory",
        "cogs",
        "turnover",
        "annual_turnover",
        "turns_vs_target",
        "inventory_days",
        "weeks_of_supply",
        "gmroi",
    ],
    by=["product"],
    period="year",
    keep="product_key IS NOT NULL",
)

DEAD_STOCK = Report(
    [
        ("stock_value", lambda m: or_zero(m.inventory_value)),
        "dead_products",
        ("dead_share", "dead_stock_share"),
        ("slow_share", "slow_mover_share"),
        ("fast_share", "fast_mover_share"),
    ]
)

DEMAND_VARIABILITY = Report(
    [
        "selling_days",
        ("mean_units", "daily_units_mean"),
        ("std_units", "daily_units_std"),
        "demand_cv",
    ],
    by=["product"],
    period=None,
    keep="product_key IS NOT NULL AND selling_days > 0",
)

VENDOR_SCORECARD = Report(
    [
        ("orders", "order_volume"),
        ("reliability", "vendor_reliability"),
        ("sla_rate", "vendor_sla_rate"),
        "cancel_rate",
        ("defect_rate", "vendor_defect_rate"),
        ("lead_time", "vendor_lead_time"),
        "margin",
        ("risk", "vendor_risk"),
        ("score", "vendor_score"),
        ("score_rank", "vendor_score_rank"),
    ],
    by=["vendor"],
    period=None,
    keep="vendor_key IS NOT NULL",
)

VENDOR_CONCENTRATION = Report(
    ["vendor_count", "revenue", "top_vendor_share", "preferred_share", "class_a_share"]
)

PROCUREMENT = Report(
    [
        "po_lines",
        "po_count",
        ("spend", "po_spend"),
        ("ordered_units", "po_ordered_units"),
        ("received_units", "po_received_units"),
        "spend_per_po",
        ("avg_sla_days", "po_cycle_time"),
        ("on_time_rate", "po_on_time_rate"),
        "price_variance",
        "receipts_vs_demand",
    ],
    by=["vendor"],
    period=None,
    keep="po_lines > 0",
)


def variance_by_basis(
    tables: Mapping[str, DataFrame],
    by: Sequence[str] = (),
    period: str = "month",
    between: Days | None = None,
) -> DataFrame:
    """Compare revenue with the prior year and the revenue target, with one row per group, period and basis."""
    metric_specs = {
        f"{basis}_{view}": Pick("revenue", basis=basis, view=view)
        for basis in BASES
        for view in VARIANCE_VIEWS
    }
    wide_df = evaluate(tables, metric_specs, by, period, between=between)
    group_keys = [column for column in wide_df.columns if column not in metric_specs]
    basis_structs = (
        F.struct(
            F.lit(basis).alias("basis"),
            *(F.col(f"{basis}_{view}").alias(view) for view in VARIANCE_VIEWS),
        )
        for basis in BASES
    )
    delta_label = format_signed_percent("delta_rate").alias("delta_label")
    long_df = wide_df.select(*group_keys, F.inline(F.array(*basis_structs)))
    return long_df.select(
        *group_keys,
        "basis",
        "actual",
        "delta",
        "delta_rate",
        delta_label,
        "target",
        "status",
    )


def evaluate_long_format(
    tables: Mapping[str, DataFrame],
    picks: Mapping[str, Pick],
    by: Sequence[str] = (),
    period: str | None = None,
    filters: Filters | None = None,
    between: Days | None = None,
) -> DataFrame:
    """Evaluate the metrics in ``picks`` and unpivot to one row per group and metric.

    Numeric results go in ``metric_value`` and strings in ``metric_text``. ``unit`` and ``definition`` describe
    the metric that each spec's basis resolves to, before its variant and view are applied.
    """
    subject_by_metric = {
        name: subject for subject, metrics in METRIC_GROUPS.items() for name in metrics
    }
    wide_df = evaluate(tables, picks, by, period, filters, between)
    dtypes = dict(wide_df.dtypes)
    stack_args = []
    glossary_rows = []
    for name, spec in picks.items():
        value_expr, text_expr = (
            ("NULL", name) if dtypes[name] == "string" else (name, "NULL")
        )
        stack_args.append(
            f"'{subject_by_metric[spec.metric]}', '{name}', CAST({value_expr} AS DOUBLE), CAST({text_expr} AS STRING)"
        )
        unit, definition = describe(BASES[spec.basis](spec.metric))
        glossary_rows.append({"metric": name, "unit": unit, "definition": definition})
    long_df = wide_df.selectExpr(
        *(column for column in wide_df.columns if column not in picks),
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (subject, metric, metric_value, metric_text)",
    )
    glossary_df = literal_frame(
        wide_df.sparkSession,
        glossary_rows,
        "metric string, unit string, definition string",
    )
    return long_df.join(glossary_df, "metric").select(
        *long_df.columns, "unit", "definition"
    )
