"""Answer a batch of business questions end to end.

Questions are checked against the guardrails and routed to KPI labels. Findings for all requested labels are computed
once into a small table. Questions are then joined to the findings, policy citations and graph links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.decisions.attribution import late_revenue_by_warehouse
from quayline.decisions.cards import join_metric_definitions
from quayline.decisions.economics import (
    rank_warehouses_by_late_revenue,
    network_exposure,
)
from quayline.decisions.policy import recommend_action, format_recommendation
from quayline.functions.core import or_zero, share
from quayline.functions.text import drop_null_strings
from quayline.graph.answers import answer_from_graph
from quayline.graph.build import get_node_type
from quayline.graph.suppliers import TOP_SUPPLIERS_LIMIT
from quayline.guard.routing import route_questions
from quayline.guard.rules import apply_guardrails
from quayline.knowledge.chunks import split_sections
from quayline.knowledge.evaluation import collect_ranked_hits
from quayline.knowledge.retrieval import retrieve_hybrid
from quayline.kpis.finance import get_order_date_range
from quayline.kpis.views import KpiViewCache
from quayline.ml import anomalies, classifiers, forecast
from quayline.ml.registry import Registry
from quayline.operators.combine import union_by_name, with_scalars
from quayline.operators.concurrency import run_concurrently
from quayline.operators.ranking import top_n_per_group
from quayline.plans.findings import FINDINGS, gather_findings
from quayline.plans.statements import StarTables
from quayline.sources.literals import literal_frame
from quayline.sources.schemas import DDL
from quayline.sources.tables import Tables, open_tables
from quayline.sources.workspace import materialize

MAX_LISTED_WAREHOUSES = 3
# Maps each model ID to the KPI label it provides evidence for.
MODEL_LABELS = {
    forecast.MODEL_ID: "category_revenue",
    anomalies.MODEL_ID: "otif",
    classifiers.CHURN_MODEL_ID: "customer_kpis",
    classifiers.STOCKOUT_MODEL_ID: "inventory_coverage",
}

_EXPOSURE_COLUMNS = (
    "late_revenue",
    "delay_cost",
    "expedite_freight",
    "unfilled_value",
    "ltv_at_risk",
)
_ACTION_CARD_FIELDS = ("action", "metric_id", "metric_name", "means", "does_not_mean")


def investigation_batch(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Answer every evaluation question with metrics, financial exposure, graph links, policy citations and actions."""
    tables = open_tables(spark, data_dir)
    registry = Registry(spark, models_dir) if models_dir else None
    return investigate(
        tables["eval_cases"].select("case_id", "question"), tables, registry=registry
    )


def investigate(
    questions_df: DataFrame,
    tables: StarTables,
    hold_for_approval: bool = False,
    registry: Registry | None = None,
) -> DataFrame:
    """Return one answer per ``case_id`` and ``question``. A ``registry`` adds its model metrics to the evidence.

    Questions blocked by the guardrails get only their ``guard_rules``, and no table is read if all are blocked.
    ``graph_nodes`` summarizes the ``graph_links`` that ``answer_from_graph`` returns in full: all their warehouses
    and segments, plus the worst suppliers. ``confidence`` averages the fraction of findings with non-null metrics
    and the highest citation similarity; it measures how well supported an answer is, not whether its actions will
    work. With ``hold_for_approval``, the actions are marked ``held`` pending manual approval.
    """
    spark = questions_df.sparkSession
    screened_df = materialize(
        apply_guardrails(questions_df, F.col("question"), F.lit("agent"))
    )
    allowed_df = route_questions(
        screened_df.where("allowed").select("case_id", "question"), "question"
    )
    routed_df = allowed_df.select(
        "case_id", F.posexplode("kpi_labels").alias("turn", "label")
    )
    (labels,) = routed_df.agg(F.collect_set("label")).first()
    if not labels:
        tables = Tables(lambda name: literal_frame(spark, [], DDL[name]))
    view_cache = KpiViewCache(tables)
    findings_df, hits_df, links_df, decision_df, context_df = run_concurrently(
        spark,
        lambda: gather_findings(spark, view_cache, labels),
        lambda: materialize(
            retrieve_hybrid(allowed_df, split_sections(tables["knowledge_docs"]))
        ),
        lambda: answer_from_graph(allowed_df, tables),
        lambda: materialize(
            recommend_action(tables).select(
                "decision", format_recommendation().alias("action")
            )
        ),
        lambda: materialize(_build_answer_context(view_cache)),
    )
    case_findings_df = routed_df.join(
        (
            union_by_name([findings_df, _model_findings(registry)])
            if registry
            else findings_df
        ),
        "label",
    )
    case_findings_df = case_findings_df.withColumn(
        "rank", F.col("turn") * (len(FINDINGS) + 1) + F.col("place")
    )
    answers_df = screened_df
    for component_df in (
        allowed_df.select("case_id", "kpi_labels"),
        collect_ranked_hits(case_findings_df, evidence="sentence"),
        case_findings_df.groupBy("case_id").agg(
            share(F.col("sentence").isNotNull()).alias("known")
        ),
        collect_ranked_hits(hits_df, citations="citation", similarities="dense_score"),
        collect_ranked_hits(_select_top_nodes(links_df), graph_nodes="node"),
        links_df.groupBy("case_id").agg(F.count("node_id").alias("graph_links")),
        _action_cards(allowed_df, case_findings_df, hits_df, decision_df),
    ):
        answers_df = answers_df.join(component_df, "case_id", "left")
    is_answered = F.col("allowed")
    return with_scalars(answers_df, decision_df.select("decision"), context_df).select(
        "case_id",
        "question",
        "allowed",
        F.col("rules").alias("guard_rules"),
        *(
            drop_null_strings(name).alias(name)
            for name in ("kpi_labels", "evidence", "citations", "graph_nodes")
        ),
        or_zero("graph_links").alias("graph_links"),
        *(
            F.when(is_answered, F.col(name)).alias(name)
            for name in ("value_at_stake", "worst_warehouses", "decision")
        ),
        F.coalesce("actions", F.array()).alias("actions"),
        (is_answered & F.lit(hold_for_approval)).alias("held"),
        ((F.col("known") + or_zero(F.array_max("similarities"))) / 2).alias(
            "confidence"
        ),
        "window_start",
        "window_end",
    )


def _build_answer_context(view_cache: KpiViewCache) -> DataFrame:
    """Build the single row shared by all answers: financial exposure, worst warehouses and order date range."""
    orders_df = view_cache.tables["fact_orders"]
    worst_warehouses_df = rank_warehouses_by_late_revenue(
        late_revenue_by_warehouse(orders_df, view_cache.tables["dim_warehouse"]),
        MAX_LISTED_WAREHOUSES,
    )
    warehouse_array = F.sort_array(
        F.collect_list(F.struct("rank", "warehouse_name", "late_revenue"))
    )
    exposure_df = network_exposure(view_cache.tables, shared=view_cache).select(
        F.struct(*_EXPOSURE_COLUMNS).alias("value_at_stake")
    )
    return with_scalars(
        exposure_df,
        worst_warehouses_df.agg(warehouse_array.alias("worst_warehouses")),
        get_order_date_range(orders_df),
    )


def _model_findings(registry: Registry) -> DataFrame:
    label_map = F.create_map(
        *(F.lit(name) for pair in MODEL_LABELS.items() for name in pair)
    )
    sentence = F.format_string(
        "The registered model %s has %s %.3f.",
        "model_id",
        "metric_name",
        "metric_value",
    )
    metrics_df = registry.entries().where("metric_value IS NOT NULL")
    return metrics_df.select(
        label_map[F.col("model_id")], F.lit(len(FINDINGS)), sentence
    ).toDF("label", "place", "sentence")


def _select_top_nodes(links_df: DataFrame) -> DataFrame:
    endpoints_df = links_df.select(
        "case_id",
        "rank",
        F.explode(F.array_compact(F.array("about", "node_id"))).alias("node"),
    )
    nodes_df = endpoints_df.groupBy("case_id", "node").agg(F.min("rank").alias("first"))
    is_supplier = get_node_type("node") == "supplier"
    worst_suppliers_df = top_n_per_group(
        nodes_df.where(is_supplier), ["case_id"], ["first"], TOP_SUPPLIERS_LIMIT
    ).drop("rank")
    return (
        nodes_df.where(~is_supplier)
        .union(worst_suppliers_df)
        .withColumnRenamed("first", "rank")
    )


def _action_cards(
    questions_df: DataFrame,
    case_findings_df: DataFrame,
    hits_df: DataFrame,
    decision_df: DataFrame,
) -> DataFrame:
    """Build each question's ``actions`` from the study recommendation, its findings and the best-matching policy."""
    study_df = with_scalars(
        questions_df.selectExpr("case_id", "-1 AS rank", "'inferential' AS metric_id"),
        decision_df,
    )
    policy_df = hits_df.where("rank = 1 AND lexical_score > 0").select(
        "case_id",
        F.lit(float("inf")).alias("rank"),
        F.lit("sample_policy").alias("metric_id"),
        F.format_string(
            "Go by %s, the best match with a score of %.2f.", "citation", "score"
        ).alias("action"),
    )
    cards_df = join_metric_definitions(
        union_by_name(
            [study_df, case_findings_df.where("action IS NOT NULL"), policy_df]
        )
    )
    return collect_ranked_hits(
        cards_df.withColumn("card", F.struct(*_ACTION_CARD_FIELDS)), actions="card"
    )
