"""A small star schema for checking metrics by hand, with nulls, duplicates, invalid dates, non-binary flags and ties.

Of the six order lines, four are revenue lines: 100 and 50 in order 1, and 200 twice in order 2. Order 3 is canceled
and order 4, placed a year earlier, is on fraud hold.
"""

from __future__ import annotations


def make_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def concat_columns(*tables: list[dict]) -> list[dict]:
    return [
        {name: value for row in rows for name, value in row.items()}
        for rows in zip(*tables, strict=True)
    ]


_ORDER_LINES = concat_columns(
    make_records(
        "order_id order_date_key customer_key product_key vendor_key warehouse_key days_ship_real",
        (1, 20170301, 1, 1, 1, 1, 2),
        (1, 20170301, 1, 2, 2, 2, 6),
        (2, 20170304, 2, 1, 1, 1, 1),
        (3, 20170230, None, 9, None, None, None),
        (4, 20160302, 3, 2, 2, 2, None),
    ),
    make_records(
        "quantity gross_sales discount_amount net_sales cogs_amount line_profit",
        (1, 120.0, 20.0, 100.0, 90.0, 10.0),
        (3, 60.0, 10.0, 50.0, 45.0, 5.0),
        (4, 210.0, 10.0, 200.0, 191.0, 9.0),
        (2, 30.0, None, 30.0, 20.0, 10.0),
        (None, 70.0, 0.0, 70.0, 60.0, None),
    ),
    make_records(
        "is_revenue is_late is_on_time is_otif is_perfect_order is_canceled is_fraud",
        (1, 0, 1, 1, 0, 0, 0),
        (2, 1, 0, 0, 0, 0, None),
        (1, -1, 1, 2, 1, None, 0),
        (0, 1, None, None, 0, 1, 0),
        (None, 0, 0, -1, 0, 0, 1),
    ),
    make_records(
        "status_code status_group payment_type",
        ("PROCESSING", "Open", "CASH"),
        ("ON_HOLD", "Exception", "CASH"),
        ("PENDING_PAYMENT", "Open", "TRANSFER"),
        ("CLOSED", "Exception", "cash"),
        ("FRAUD_HOLD", "Exception", None),
    ),
)

STAR_SCHEMA_TABLES = {
    "fact_orders": [*_ORDER_LINES, _ORDER_LINES[2]],
    "fact_shipments": concat_columns(
        make_records(
            "order_id order_date_key ship_date_key customer_key region_key carrier_key mode_code",
            (1, 20170301, 20170303, 1, 1, 1, "STD"),
            (1, 20170301, 20170307, 1, 2, 2, "SEC"),
            (2, 20170304, 20170305, 2, 3, 1, "FIR"),
            (5, 20170304, 20170320, 3, 99, None, "SAM"),
        ),
        make_records(
            "is_late is_on_time is_in_full is_otif is_perfect_order is_advance is_canceled_ship late_delivery_risk",
            (0, 1, 1, 1, 0, 0, 0, False),
            (1, 0, 1, 0, 0, 0, 0, True),
            (-1, 2, 1, 1, 1, 1, 0, True),
            (1, None, 0, 0, 0, None, 1, None),
        ),
        make_records(
            "days_ship_real days_ship_scheduled days_delay unit_count freight_cost delay_cost co2_kg distance_km_proxy",
            (2, 4, -2, 1, 10.0, 0.0, 5.0, 100.0),
            (6, 3, 3, 3, 20.0, 6.0, 10.0, 200.0),
            (1, 1, 0, 8, 30.0, 6.0, 40.0, 300.0),
            (None, 0, None, None, None, None, None, None),
        ),
    ),
    "fact_inventory": concat_columns(
        make_records(
            "date_key product_key on_hand_units on_hand_value backorder_units backorder_value stockout_flag",
            (20170301, 1, 10.0, 100.0, 9.0, 90.0, 0),
            (20170308, 1, 6.0, 60.0, 2.0, 20.0, 2),
            (20170308, 2, 2.0, 20.0, None, None, None),
            (20170332, 2, 2.0, None, None, None, 1),
        ),
        make_records(
            "safety_stock_units reorder_point_units receipts_units issues_units demand_units unfilled_units",
            (9.0, 9.0, 7.0, 4.0, 5.0, 1.0),
            (3.0, 5.0, 0.0, 6.0, 6.0, 1.0),
            (1.0, 2.0, 2.0, 0.0, 0.0, None),
            (None, None, None, None, None, 2.0),
        ),
        make_records("unfilled_value", (10.0,), (15.0,), (None,), (None,)),
    ),
    "fact_procurement": make_records(
        "po_date_key promised_date_key product_key po_number ordered_units received_units po_value sla_days "
        "is_on_time_receipt",
        (20170302, 20170309, 1, "A", 10.0, 8.0, 120.0, 7, True),
        (20170305, 20170319, 2, "B", 0.0, 3.0, 40.0, 14, False),
        (20170305, -1, 2, "B", 5.0, None, None, None, None),
    ),
    "fact_returns": make_records(
        "return_date_key order_id source_system_key quantity return_value",
        (20170309, "1", 1, 1, 25.0),
        (20170309, "R7", 2, 2, 8.0),
        (20170310, "R7", 2, None, None),
    ),
    "dim_customer": make_records(
        "customer_key segment bill_to_country",
        (1, "Trade", "X"),
        (1, "Trade", "X"),
        (2, "Home", "Y"),
        (3, None, "Z"),
    ),
    "dim_product": make_records(
        "product_key category_name abc_class list_price preferred_flag vendor_key",
        (1, "Tools", "A", 10.0, 1, 1),
        (2, "Toys", "C", 4.0, -1, None),
    ),
    "dim_warehouse": make_records(
        "warehouse_key warehouse_name", (1, "North"), (2, "South")
    ),
    "dim_region": make_records(
        "region_key region_name country_name",
        (1, "Coast", "X"),
        (2, "Coast", "X"),
        (3, "Hills", "X"),
    ),
}
