"""Metric cards that pair each recommendation with the definition and caveats of the metric it cites."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.decisions.ledger import get_proposals
from quayline.operators.combine import with_scalars
from quayline.sources.literals import literal_frame


class MetricDefinition(NamedTuple):
    metric_id: str
    metric_name: str
    means: str
    does_not_mean: str


# Metrics a recommendation may cite: ID, display name, definition and common misinterpretation.
METRIC_DEFINITIONS = (
    MetricDefinition(
        "late_revenue",
        "late-line revenue",
        "The net sales of revenue lines that left later than promised.",
        "Money that was lost, or that fixing the delays would bring in.",
    ),
    MetricDefinition(
        "delay_cost",
        "delay cost",
        "The delay charge that the transport system records for each shipment.",
        "An expense that was booked or paid.",
    ),
    MetricDefinition(
        "expedite_freight",
        "expedite freight",
        "What was paid to carry the shipments that were expedited.",
        "A saving that can be had without hurting service.",
    ),
    MetricDefinition(
        "inventory",
        "inventory coverage",
        "Units in stock per unit of demand, averaged over the stock counts.",
        "The stock value that the accounts report.",
    ),
    MetricDefinition(
        "stockout",
        "stockout rate",
        "How often a stock count found a product unavailable.",
        "The sales that were missed for lack of stock.",
    ),
    MetricDefinition(
        "churn_proxy",
        "180-day inactivity",
        "Customers whose last order lies more than 180 days before the extract ends.",
        "Customers who have closed their account.",
    ),
    MetricDefinition(
        "growth",
        "calendar revenue",
        "Revenue by the calendar year of the order.",
        "A trend, where the extract covers only part of a year.",
    ),
    MetricDefinition(
        "otif",
        "OTIF",
        "The share of orders in which every line arrived on time and complete.",
        "An amount of money.",
    ),
    MetricDefinition(
        "vendor_sla",
        "vendor on-time receipt",
        "How often purchase order lines were received by the promised day.",
        "A penalty that a vendor owes.",
    ),
    MetricDefinition(
        "sample_policy",
        "SAMPLE policy",
        "Advice taken from an example policy in the knowledge base.",
        "A rule that is in force.",
    ),
    MetricDefinition(
        "inferential",
        "mix-adjusted late-rate gap",
        "How much more often a warehouse is late than others that ship the same categories.",
        "What would happen if its orders were moved elsewhere.",
    ),
)

_DEFINITION_SCHEMA = (
    "metric_id string, metric_name string, means string, does_not_mean string"
)


def join_metric_definitions(actions: DataFrame) -> DataFrame:
    """Left join metric definitions on ``metric_id``, flagging unmatched actions as ``refused``."""
    definitions = literal_frame(
        actions.sparkSession,
        (entry._asdict() for entry in METRIC_DEFINITIONS),
        _DEFINITION_SCHEMA,
    )
    return actions.join(definitions, "metric_id", "left").select(
        *actions.columns,
        "metric_name",
        "means",
        "does_not_mean",
        F.col("metric_name").isNull().alias("refused"),
    )


def build_action_cards(events: DataFrame) -> DataFrame:
    """Build one card per proposed action, with the extract's date range as ``window_start`` and ``window_end``.

    A null ``metric_id`` defaults to late revenue if ``dollars_at_stake`` is set, and to OTIF otherwise.
    """
    default_metric_id = F.when(
        F.col("dollars_at_stake").isNotNull(), "late_revenue"
    ).otherwise("otif")
    actions = get_proposals(events).select(
        "item_id",
        "title",
        F.coalesce("metric_id", default_metric_id).alias("metric_id"),
    )
    event_date = F.col("event_ts").cast("date")
    date_range_df = events.agg(
        F.min(event_date).alias("window_start"), F.max(event_date).alias("window_end")
    )
    return with_scalars(join_metric_definitions(actions), date_range_df)
