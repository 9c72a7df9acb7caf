"""Units and definitions for every metric in the catalogue. Aliases inherit both from their target metric."""

from __future__ import annotations

from quayline.metrics.catalogue import METRICS, Alias

_DEFINITIONS_BY_UNIT = {
    "USD": {
        "revenue": "Net sales of the revenue lines.",
        "gross_sales": "Sales of the revenue lines before discounts.",
        "discount": "Discounts given on the revenue lines.",
        "profit": "Profit of the revenue lines.",
        "cogs": "Cost of the goods on the revenue lines.",
        "aov": "Revenue per order with a revenue line.",
        "asp": "Revenue per unit sold.",
        "revenue_per_customer": "Revenue per active customer.",
        "profit_per_order": "Profit per order with a revenue line.",
        "return_value": "Value of the returned lines, by the day of the return.",
        "fraud_value": "Net sales of the lines held as fraud.",
        "freight": "Freight cost, by the day of the order.",
        "freight_shipped": "Freight cost, by the day of shipping.",
        "delay_cost": "Delay charges, by the day of the order.",
        "cost_to_serve": "Discounts, freight, delay charges, returns and fraud together.",
        "contribution": "Revenue less the cost of goods and freight.",
        "lost_sales": "Canceled and fraudulent sales, and demand that went unfilled.",
        "total_cost": "Cost of goods, freight, delay charges, returns and unfilled demand together.",
        "receivables": "Net sales of the lines that await payment.",
        "payables": "Purchases of the period's last seven days.",
        "working_capital": "Closing stock plus receivables less payables.",
        "revenue_target": "Revenue of a year earlier plus the planned growth.",
        "at_risk_revenue": "Revenue that is late, in exception or unpaid.",
        "perfect_revenue": "Revenue of the lines flagged as perfect.",
        "backorder_value": "Value of backorders at the last count.",
        "price_variance": "What received units cost beyond their list price.",
        "cost_per_shipment": "Freight per shipped order.",
        "cost_per_unit": "Freight per shipped unit.",
        "cost_per_km": "Freight per kilometre.",
        "on_hand_value": "Value of the stock at the last count.",
        "avg_inventory": "Mean value of the stock over the days it was counted.",
        "unfilled_value": "Value of the demand that stock did not meet.",
        "cost_of_returns": "Returned value plus half a shipment's freight for each return.",
        "cost_of_stockout": "Unfilled demand plus the margin on it.",
        "po_spend": "Value of purchase order lines, by the day they were placed.",
        "po_value_promised": "Value of purchase order lines, by the day they were promised for.",
        "spend_per_po": "Spend per purchase order.",
    },
    "count": {
        "order_volume": "Distinct orders.",
        "order_lines": "Order lines.",
        "active_customers": "Distinct customers with a revenue line.",
        "return_orders": "Distinct orders and receipts with a return.",
        "stockout_events": "Stock counts that found a stockout.",
        "backlog": "Orders with an open or exceptional line that is neither canceled nor fraud.",
        "selling_days": "Days on which a revenue line has a quantity.",
        "vendor_count": "Distinct vendors on order lines.",
        "shipment_volume": "Distinct orders with a shipment, by the day of the order.",
        "orders_shipped": "Distinct orders with a shipment, by the day of shipping.",
        "countries_served": "Distinct countries that shipments went to.",
        "regions_served": "Distinct named regions that shipments went to.",
        "billing_countries": "Distinct countries in which the customers of shipments are billed.",
        "median_daily_volume": "Shipped orders on the median day that had any.",
        "dead_products": "Known products that were counted but never issued.",
        "exception_count": "Orders with a late or exceptional line.",
        "sla_breaches": "Orders with a shipment that was not on time.",
        "po_lines": "Purchase order lines.",
        "po_count": "Distinct purchase orders.",
    },
    "units": {
        "units_sold": "Quantity on the revenue lines.",
        "return_units": "Quantity returned.",
        "backorder_units": "Backorders at the last count.",
        "daily_units_mean": "Mean of the units sold on a selling day.",
        "daily_units_std": "Standard deviation of the units sold on a selling day.",
        "on_hand_units": "Stock at the last count.",
        "safety_stock_units": "Safety stock at the last count.",
        "reorder_point_units": "Reorder points at the last count.",
        "unfilled_units": "Demand that stock did not meet.",
        "receipts_units": "Stock taken in.",
        "issues_units": "Stock given out.",
        "throughput_units": "Quantity shipped.",
        "po_ordered_units": "Quantity ordered from vendors.",
        "po_received_units": "Quantity received from vendors.",
    },
    "days": {
        "working_capital_days": "Working capital in days of revenue.",
        "inventory_days": "Mean stock value in days of the cost of goods.",
        "dso": "Receivables in days of revenue.",
        "dpo": "Payables in days of the cost of goods.",
        "cash_cycle": "Days of stock plus days of receivables less days of payables.",
        "lead_time": "Mean time that a shipment took.",
        "lead_time_median": "Median time that a shipment took.",
        "lead_time_std": "Standard deviation of the time that a shipment took.",
        "scheduled_lead_time": "Mean time that a shipment was meant to take.",
        "vendor_lead_time": "Mean time that an order line took to ship.",
        "avg_delay_days": "Mean delay of a shipment, where an early one has none.",
        "po_cycle_time": "Mean agreed lead time of a purchase order line.",
    },
    "days squared": {
        "lead_time_variance": "Variance of the time that a shipment took."
    },
    "weeks": {"weeks_of_supply": "Mean stock value in weeks of the cost of goods."},
    "fraction of orders": {
        "vendor_sla_rate": "Orders with a line on time.",
        "vendor_reliability": "Orders with a line on time and in full.",
        "vendor_perfect_order_rate": "Orders with a perfect line.",
        "vendor_defect_rate": "Orders with a canceled or fraudulent line.",
        "vendor_quality": "Orders without a canceled or fraudulent line.",
        "vendor_return_rate": "Returns of every source, counter receipts included.",
        "return_rate": "Returns that came through the order system.",
        "cancel_rate": "Orders with a canceled line.",
        "fraud_rate": "Orders with a line held as fraud.",
        "on_hold_rate": "Orders with a line on hold.",
        "processing_rate": "Orders with a line being processed.",
        "pending_rate": "Orders with a line that awaits payment.",
        "complete_rate": "Orders with a complete or closed line.",
        "cash_rate": "Orders paid in cash.",
        "transfer_rate": "Orders paid by transfer.",
        "exception_rate": "Orders with a late or exceptional line.",
    },
    "fraction of shipped orders": {
        "otif_rate": "Orders with a shipment on time and in full.",
        "on_time_rate": "Orders with a shipment on time.",
        "perfect_order_rate": "Orders with a perfect shipment.",
        "in_full_rate": "Orders with a complete shipment.",
        "late_rate": "Orders with a shipment flagged as late.",
        "delay_rate": "Orders with a shipment that took longer than scheduled.",
        "advance_rate": "Orders with a shipment flagged as expedited.",
        "failed_delivery_rate": "Orders with a canceled shipment.",
        "expedite_rate": "Orders sent first class or same day.",
        "air_share": "Orders sent first class.",
        "ground_share": "Orders sent standard or second class.",
        "mode_mix": "Orders sent by the mode at hand, among all chosen modes.",
        "same_day_on_time_rate": "Orders on time among those sent same day.",
        "first_class_on_time_rate": "Orders on time among those sent first class.",
        "second_class_on_time_rate": "Orders on time among those sent second class.",
        "standard_class_on_time_rate": "Orders on time among those sent standard class.",
    },
    "fraction of revenue": {
        "revenue_share": "The group's part of the revenue of all groups.",
        "margin": "Profit.",
        "cost_to_serve_rate": "The cost to serve.",
        "total_cost_rate": "The total cost of the supply chain.",
        "freight_share_of_sales": "Freight.",
        "top_vendor_share": "The largest vendor's part.",
        "preferred_share": "Products of preferred vendors.",
        "class_a_share": "Class A products.",
    },
    "fraction": {
        "discount_rate": "Discounts over gross sales.",
        "revenue_yoy_rate": "Change in revenue from a year earlier.",
        "profit_yoy_rate": "Change in profit from a year earlier.",
        "order_volume_yoy_rate": "Change in orders from a year earlier.",
        "fill_rate": "Units sold over units sold, unfilled and canceled.",
        "line_fill_rate": "Order lines that are revenue lines.",
        "late_line_rate": "Order lines that are late.",
        "stockout_rate": "Stock counts that found a stockout.",
        "service_level": "Stock counts that found no stockout.",
        "backorder_rate": "Backorders over stock and backorders, at the last count.",
        "predicted_late_rate": "Shipments that the source expected to be late.",
        "vendor_risk": "Weighted lateness, defects, spread of lead times and cancellations.",
        "single_source_share": "Products that name a vendor.",
        "utilization": "Stock over stock plus twice the safety stock.",
        "slow_mover_share": "Closing stock value in class C.",
        "fast_mover_share": "Closing stock value in class A.",
        "dead_stock_share": "Closing stock value in products that were never issued.",
        "inventory_quality": "Closing stock value that is not dead.",
        "po_on_time_rate": "Purchase order lines received on time.",
        "vendor_snapshot_reliability": "Mean of the vendors' monthly reliability.",
        "vendor_snapshot_risk": "Mean of the vendors' monthly risk.",
    },
    "ratio": {
        "revenue_vs_target": "Revenue over its target.",
        "turnover": "Cost of goods over mean stock value.",
        "annual_turnover": "Turnover scaled to a year.",
        "turns_vs_target": "Annual turnover over its target.",
        "gmroi": "Profit over mean stock value.",
        "demand_cv": "Standard deviation of daily units over their mean.",
        "receipts_vs_demand": "Units received from vendors over units demanded.",
        "capacity_strain": "Shipped orders per calendar day over those of the median day.",
    },
    "points of 100": {
        "health_score": "Service, fill, margin, stock and vendor punctuality, weighted.",
        "vendor_score": "Reliability, quality, low risk and margin, weighted.",
        "route_score": "OTIF, few delays and low cost, weighted.",
        "sustainability_score": "Ground transport, low emissions and little expediting, weighted.",
    },
    "rank": {
        "vendor_score_rank": "Place of the vendor score among all vendors, from 1."
    },
    "km": {"distance_km": "Estimated distance shipped."},
    "kg": {
        "co2_kg": "Emissions of the shipments.",
        "co2_per_shipment": "Emissions per shipped order.",
        "co2_intensity": "Emissions per dollar of revenue.",
        "co2_if_shifted": "Emissions if half of the air shipments went by ground.",
    },
    "tonnes": {"co2_tonnes": "Emissions of the shipments."},
    "text": {
        "revenue_yoy_label": "Change in revenue from a year earlier, as a signed percentage.",
        "profit_yoy_label": "Change in profit from a year earlier, as a signed percentage.",
        "order_volume_yoy_label": "Change in orders from a year earlier, as a signed percentage.",
    },
}
_ENTRIES = {
    name: (unit, definition)
    for unit, definitions in _DEFINITIONS_BY_UNIT.items()
    for name, definition in definitions.items()
}


def describe(metric: str) -> tuple[str, str]:
    """Return a metric's unit and definition, before any variant or view is applied."""
    formula = METRICS[metric]
    if isinstance(formula, Alias):
        unit, definition = describe(formula.metric)
        return unit, f"{definition} The same as {formula.metric}."
    return _ENTRIES[metric]
