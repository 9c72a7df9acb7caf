"""Weekly decision brief: a one-page summary of the recommended action, financial exposure and top contributors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayline.decisions import economics
from quayline.decisions.policy import recommend_action, format_recommendation
from quayline.graph.suppliers import rank_suppliers_by_late_revenue
from quayline.kpis.inventory import latest_stock
from quayline.operators.concurrency import map_concurrently
from quayline.plans.statements import StarTables, QueryTemplate
from quayline.sources import files
from quayline.sources.literals import literal_frame
from quayline.sources.tables import open_tables
from quayline.sources.workspace import resolve_output_dir

MAX_LISTED_ITEMS = 5

SECTIONS = {
    "Next action": QueryTemplate(
        lambda tables: recommend_action(tables).withColumn(
            "action", format_recommendation()
        ),
        "{action}",
        "Its size explains ${volume_dollars:,.0f} of its late revenue; its own late rate adds ${excess_dollars:,.0f}.",
        "Expediting signals '{refused_signal}', which is refused: shipments are expedited because they look late.",
    ),
    "Value at stake": QueryTemplate(
        economics.network_exposure,
        "${late_revenue:,.0f} of ${revenue:,.0f} in revenue, or {late_share_pct:.1f}%, shipped late.",
        "Order OTIF lies between {otif_low:.1f}% and {otif_high:.1f}%, a gap to target of {otif_gap_pp:.1f} points.",
        "Delays cost ${delay_cost:,.0f} and expediting ${expedite_freight:,.0f}.",
        "Demand worth ${unfilled_value:,.0f} went unfilled, and customers worth ${ltv_at_risk:,.0f} have gone quiet.",
        "Revenue changed by {yoy_delta_m:+,.2f} million dollars between the compared years.",
    ),
    "Warehouses with most late revenue": QueryTemplate(
        lambda tables: economics.worst_warehouses(
            tables["fact_orders"], tables["dim_warehouse"], MAX_LISTED_ITEMS
        ),
        "{rank}. {warehouse_name}: ${late_revenue:,.0f}, with {late_pct:.1f}% of lines late and {otif_pct:.1f}% OTIF.",
    ),
    "Carriers with most delay cost": QueryTemplate(
        lambda tables: economics.rank_carriers_by_delay_cost(
            tables["fact_shipments"], MAX_LISTED_ITEMS
        ),
        "{rank}. Carrier {carrier_key}: ${delay_cost:,.0f}, with {late_pct:.1f}% of shipments late.",
    ),
    "Suppliers behind most late dollars": QueryTemplate(
        lambda tables: rank_suppliers_by_late_revenue(
            tables["fact_orders"], MAX_LISTED_ITEMS
        ),
        "{rank}. Supplier {vendor_key}: ${late_revenue:,.0f}, with {otif_pct:.1f}% of lines OTIF.",
    ),
    "Stock": QueryTemplate(
        lambda tables: latest_stock(tables["fact_inventory"]),
        "The count of {date_key} found ${on_hand_m:,.2f}M on hand and {stockout_pct:.1f}% of positions out of stock.",
    ),
}
CAVEAT = "Late revenue is exposure to poor service. It is neither lost sales nor a saving to be had."


def decision_brief(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weekly brief as ``brief.md`` and return its sentences by ``section`` and ``position``."""
    sections = compose_brief(spark, open_tables(spark, data_dir))
    files.write_text(
        spark,
        files.join(resolve_output_dir(spark, "decision_brief", out_dir), "brief.md"),
        render_markdown(sections),
    )
    rows = (
        {"section": title, "position": position, "sentence": sentence}
        for title, sentences in sections.items()
        for position, sentence in enumerate(sentences, 1)
    )
    return literal_frame(spark, rows, "section string, position int, sentence string")


def compose_brief(spark: SparkSession, tables: StarTables) -> dict[str, list[str]]:
    """Compute the sections concurrently and return their sentences by title, omitting empty sections."""
    rendered_sections = map_concurrently(
        spark, lambda template: template.phrase(tables), SECTIONS.values()
    )
    return {
        title: sentences
        for title, sentences in zip(SECTIONS, rendered_sections)
        if sentences
    }


def render_markdown(sections: Mapping[str, Sequence[str]]) -> str:
    parts = [
        "\n".join([f"## {title}\n", *sentences])
        for title, sentences in sections.items()
    ]
    return "\n\n".join(["# Decision brief", *parts, f"_{CAVEAT}_\n"])
