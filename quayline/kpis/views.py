"""The KPI views that SQL users see, and the bundle of them that the dashboard loads."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.kpis import customers, finance, inventory, logistics, service
from quayline.kpis.tallies import order_tallies
from quayline.operators.combine import union_by_name
from quayline.operators.concurrency import run_concurrently
from quayline.sources.workspace import materialize

# Each view's definition, followed by the tables it takes.
VIEWS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "kpi_executive": (finance.executive_summary, ("fact_orders",)),
    "kpi_growth": (finance.yearly_growth, ("fact_orders",)),
    "kpi_late_revenue": (finance.late_revenue_pool, ("fact_orders",)),
    "kpi_weekly_demand": (finance.weekly_demand, ("fact_orders", "dim_product")),
    "kpi_otif": (service.order_service, ("fact_orders",)),
    "kpi_logistics": (logistics.network_logistics, ("fact_shipments",)),
    "kpi_purchasing": (logistics.purchasing_summary, ("fact_procurement",)),
    "kpi_inventory": (inventory.stock_summary, ("fact_inventory",)),
    "kpi_latest_stock": (inventory.latest_stock, ("fact_inventory",)),
    "kpi_stockout_risk": (
        inventory.product_stockouts,
        ("fact_inventory", "dim_product"),
    ),
    "kpi_customer": (customers.retention_summary, ("fact_orders", "dim_customer")),
    "kpi_customer_value": (customers.lifetime_values, ("fact_orders", "dim_customer")),
}

DASHBOARD_SECTIONS = (
    "executive",
    "otif",
    "logistics",
    "inventory",
    "customer",
    "growth",
)


def build_kpi_view(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    define, inputs = VIEWS[name]
    return define(*(tables[table] for table in inputs))


def register_views(
    tables: Mapping[str, DataFrame], names: Iterable[str] = tuple(VIEWS)
) -> dict[str, DataFrame]:
    """Register the named views in the tables' session. They are computed when they are read."""
    views = {name: build_kpi_view(tables, name) for name in names}
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


class KpiViewCache:
    """The KPI views for a job that needs several: two passes over the order lines, made on first use, serve all."""

    _FROM_ORDER_TALLIES = {
        "kpi_executive": finance.executive_figures,
        "kpi_growth": finance.yearly_figures,
        "kpi_late_revenue": finance.late_figures,
        "kpi_otif": service.service_figures,
    }

    def __init__(self, tables: Mapping[str, DataFrame]):
        self.tables = tables
        self._passes: list[DataFrame] = []
        self._first_use = threading.Lock()

    def view(self, name: str) -> DataFrame:
        if name in self._FROM_ORDER_TALLIES:
            return self._FROM_ORDER_TALLIES[name](self.order_tallies())
        if name == "kpi_customer":
            return customers.compute_retention_metrics(
                self._tallies()[1], self.tables["dim_customer"]
            )
        return build_kpi_view(self.tables, name)

    def order_tallies(self) -> DataFrame:
        return self._tallies()[0]

    def _tallies(self) -> list[DataFrame]:
        orders = self.tables["fact_orders"]
        with self._first_use:
            self._passes = self._passes or run_concurrently(
                orders.sparkSession,
                lambda: materialize(order_tallies(orders, by_year=True)),
                lambda: materialize(
                    customers.aggregate_customer_orders(orders)[
                        "customer_key", "monetary", "last_order"
                    ]
                ),
            )
        return self._passes


def build_dashboard_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Publish the dashboard's views and return their figures, one row per section, period and metric."""
    register_views(tables, [f"kpi_{section}" for section in DASHBOARD_SECTIONS])
    shared = KpiViewCache(tables)
    return union_by_name(
        _unpivot_metrics(section, shared.view(f"kpi_{section}"))
        for section in DASHBOARD_SECTIONS
    )


def _unpivot_metrics(section: str, view: DataFrame) -> DataFrame:
    metrics = [column for column in view.columns if column != "calendar_year"]
    period = (
        F.col("calendar_year").cast("string")
        if "calendar_year" in view.columns
        else F.lit("all")
    )
    labelled = view.select(
        F.lit(section).alias("section"),
        period.alias("period"),
        *(F.col(name).cast("double") for name in metrics),
    )
    return labelled.unpivot(["section", "period"], metrics, "metric", "metric_value")
