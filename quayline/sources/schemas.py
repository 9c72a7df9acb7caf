"""Declared schemas for all tables. The first column of each table is its primary key."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

FACTS = (
    "fact_orders",
    "fact_shipments",
    "fact_inventory",
    "fact_procurement",
    "fact_returns",
)
DIMENSIONS = ("dim_customer", "dim_product", "dim_warehouse")
STAR_TABLES = FACTS + DIMENSIONS
LOOKUP_TABLES = ("dim_vendor", "dim_carrier", "dim_region")
# The date key that each fact table is most often filtered on.
FACT_DATE_KEYS = {
    "fact_orders": "order_date_key",
    "fact_shipments": "order_date_key",
    "fact_inventory": "date_key",
    "fact_procurement": "po_date_key",
    "fact_returns": "return_date_key",
}

DDL = {
    "fact_orders": """
        order_line_key bigint, order_item_id bigint, order_id bigint, order_date_key int,
        order_ts timestamp_ntz, customer_key bigint, product_key bigint, region_key bigint,
        warehouse_key bigint, vendor_key bigint, carrier_key bigint, market_code string, mode_code string,
        status_code string, status_group string, payment_type string, source_system_key int, quantity int,
        unit_price double, gross_sales double, discount_amount double, discount_rate double,
        net_sales double, line_profit double, profit_ratio double, cogs_amount double,
        days_ship_real smallint, is_canceled int, is_fraud int, is_revenue int, is_late int, is_on_time int,
        is_otif int, is_perfect_order int, landed_at timestamp_ntz""",
    "fact_shipments": """
        shipment_key bigint, order_id bigint, order_date_key int, ship_date_key int, order_ts timestamp_ntz,
        ship_ts timestamp_ntz, customer_key bigint, region_key bigint, warehouse_key bigint,
        carrier_key bigint, market_code string, mode_code string, status_code string, source_system_key int,
        days_ship_real smallint, days_ship_scheduled smallint, days_delay smallint,
        late_delivery_risk boolean, is_late int, is_on_time int, is_advance int, is_canceled_ship int,
        is_in_full int, is_otif int, is_perfect_order int, line_count bigint, unit_count int,
        net_sales_amount double, freight_cost double, delay_cost double, co2_kg double,
        distance_km_proxy double""",
    "fact_inventory": """
        inventory_key bigint, date_key int, product_key bigint, warehouse_key bigint, vendor_key bigint,
        source_system_key int, on_hand_units double, on_hand_value double, receipts_units double,
        issues_units double, demand_units double, unfilled_units double, unfilled_value double,
        backorder_units double, backorder_value double, stockout_flag int, safety_stock_units double,
        reorder_point_units double, target_dos double, snapshot_ts timestamp_ntz, source_class string""",
    "fact_procurement": """
        po_line_key bigint, po_date_key int, promised_date_key int, po_ts timestamp_ntz, product_key bigint,
        vendor_key bigint, warehouse_key bigint, source_system_key int, po_number string,
        ordered_units double, received_units double, po_value double, sla_days int,
        is_on_time_receipt boolean, source_class string""",
    "fact_returns": """
        return_line_key bigint, return_date_key int, return_ts timestamp_ntz, order_id string,
        customer_key bigint, product_key bigint, region_key bigint, warehouse_key bigint, vendor_key bigint,
        source_system_key int, return_type string, quantity int, return_value double, is_fraud boolean,
        is_canceled boolean""",
    "dim_customer": """
        customer_key bigint, customer_name string, first_name string, last_name string, segment string,
        bill_to_city string, bill_to_state string, bill_to_postal string, bill_to_country string,
        latitude double, longitude double, last_contact_date date, source_system_key int""",
    "dim_product": """
        product_key bigint, product_nk string, product_name string, category_name string,
        department_name string, vendor_key bigint, preferred_flag int, list_price double, abc_class string,
        is_active int, source_system_key int""",
    "dim_warehouse": """
        warehouse_key bigint, warehouse_code string, warehouse_name string, market_code string,
        warehouse_type string, timezone string,
        user_grants array<struct<user_principal_name: string, role_code: string>>""",
    "dim_vendor": """
        vendor_key bigint, vendor_nk string, vendor_name string, vendor_type string, sla_lead_time_days int,
        preferred_flag int, risk_tier string""",
    "dim_carrier": """
        carrier_key bigint, carrier_code string, carrier_name string, carrier_type string, service_class string,
        risk_tier string""",
    "dim_region": """
        region_key bigint, market_code string, market_name string, region_name string, country_name string,
        state_name string, city_name string""",
    "graph_questions": "case_id string, question string",
    "knowledge_docs": "doc_name string, kind string, written_at timestamp_ntz, body string, tags array<string>",
    "eval_cases": """
        case_id string, question string, agent string, relevant_doc_ids array<string>,
        must_include_terms array<string>""",
    "request_log": """
        request_id bigint, ts timestamp_ntz, actor string, user_role string, surface string,
        request_text string, route string, latency_ms double, ttft_ms double, tokens_in int, tokens_out int,
        tokens_per_sec double, cache_hit int, prompt_chars int, cost_usd double""",
    "ledger_events": """
        event_id bigint, event_ts timestamp_ntz, item_id string, event_kind string, status string,
        note string, title string, rationale string, dollars_at_stake double, metric_id string,
        owner_team string, channel string""",
}


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL(DDL[table])


def get_column_names(table: str) -> list[str]:
    return schema_of(table).fieldNames()


def is_flag(column: str) -> bool:
    """Return whether the column follows the flag naming convention, e.g. ``is_late`` or ``stockout_flag``."""
    return column.startswith("is_") or column.endswith("_flag")
