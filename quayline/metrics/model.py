"""Star schema model for the metric layer: facts, their date keys and the dimensions they can be sliced by."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.dates import resolve_date_column
from quayline.metrics.vendor_months import vendor_months
from quayline.sources.months import KeyRange
from quayline.sources.schemas import get_column_names, is_flag
from quayline.sources.tables import read_date_range

# Maps user-facing dimension names to column names.
DIMENSIONS = {
    "market": "market_code",
    "region": "region_key",
    "region_name": "region_name",
    "country": "country_name",
    "billing_country": "bill_to_country",
    "site": "warehouse_key",
    "warehouse": "warehouse_name",
    "vendor": "vendor_key",
    "vendor_name": "vendor_name",
    "vendor_tier": "vendor_tier",
    "carrier": "carrier_key",
    "carrier_name": "carrier_name",
    "mode": "mode_code",
    "status": "status_code",
    "payment_type": "payment_type",
    "source_system": "source_system_key",
    "product": "product_key",
    "category": "category_name",
    "department": "department_name",
    "abc_class": "abc_class",
    "customer": "customer_key",
    "segment": "segment",
}


@dataclass(frozen=True)
class DimensionLookup:
    """A dimension table, its join key and the columns it adds to a fact, each mapped to a SQL expression."""

    table: str
    key: str
    columns: Mapping[str, str]
    has_copies: bool = False


LOOKUPS = (
    DimensionLookup(
        "dim_warehouse", "warehouse_key", {"warehouse_name": "warehouse_name"}
    ),
    DimensionLookup(
        "dim_region",
        "region_key",
        {"region_name": "region_name", "country_name": "country_name"},
    ),
    DimensionLookup(
        "dim_vendor",
        "vendor_key",
        {"vendor_name": "vendor_name", "vendor_tier": "risk_tier"},
    ),
    DimensionLookup("dim_carrier", "carrier_key", {"carrier_name": "carrier_name"}),
    DimensionLookup(
        "dim_product",
        "product_key",
        {
            "category_name": "category_name",
            "department_name": "department_name",
            "abc_class": "abc_class",
            "list_price": "list_price",
            "is_preferred": "preferred_flag > 0",
            "is_listed": "true",
        },
    ),
    DimensionLookup(
        "dim_customer",
        "customer_key",
        {"segment": "segment", "bill_to_country": "bill_to_country"},
        has_copies=True,
    ),
)


@dataclass(frozen=True)
class Fact:
    """A table paired with one of its date keys. Each date role of a table is modelled as a separate fact."""

    table: str
    dated_by: str | None
    derive: Callable[[DataFrame], DataFrame] | None = None
    derived_keys: tuple[str, ...] = ()

    def reaches(self, column: str) -> bool:
        """Return whether this fact can be sliced by a dimension column. If not, its measures ignore that dimension."""
        fact_columns = self.derived_keys or get_column_names(self.table)
        return column in fact_columns or any(
            column in lookup.columns and lookup.key in fact_columns
            for lookup in LOOKUPS
        )

    def rows(
        self,
        tables: Mapping[str, DataFrame],
        date_range: tuple[date, date] | None = None,
    ) -> DataFrame:
        """Read the fact, casting flags to boolean and adding a ``day`` column if it has a date key.

        ``date_range`` is pushed down to the stored date key to avoid a full scan, but the result may include rows
        outside it. Derived facts aggregate order lines over whole months.
        """
        if date_range:
            date_key, start = (
                ("order_date_key", date_range[0].replace(day=1))
                if self.derive
                else (self.dated_by, date_range[0])
            )
            df = read_date_range(
                tables,
                self.table,
                KeyRange(
                    date_key, *(int(f"{day:%Y%m%d}") for day in (start, date_range[1]))
                ),
            )
        else:
            df = tables[self.table]
        if self.derive:
            df = self.derive(df)
        column_exprs = {
            name: F.expr(f"coalesce(CAST({name} AS INT) > 0, false)")
            for name in df.columns
            if is_flag(name)
        }
        if self.dated_by:
            column_exprs["day"] = resolve_date_column(df, self.dated_by)
        return df.withColumns(column_exprs)


def with_lookups(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    required_columns: Iterable[str | None],
) -> DataFrame:
    """Left join dimension tables to add any ``required_columns`` they provide that are missing from ``df``."""
    missing_columns = set(required_columns).difference(df.columns)
    for lookup in LOOKUPS:
        if names := [name for name in lookup.columns if name in missing_columns]:
            attribute_exprs = (f"{lookup.columns[name]} AS {name}" for name in names)
            dim_df = tables[lookup.table].selectExpr(lookup.key, *attribute_exprs)
            df = df.join(
                dim_df.distinct() if lookup.has_copies else dim_df, lookup.key, "left"
            )
    return df


ORDERS = Fact("fact_orders", "order_date_key")
# Shipments use the order date so that their cost falls in the same period as the related revenue.
SHIPMENTS = Fact("fact_shipments", "order_date_key")
DISPATCHES = Fact("fact_shipments", "ship_date_key")
INVENTORY = Fact("fact_inventory", "date_key")
PURCHASES = Fact("fact_procurement", "po_date_key")
PROMISES = Fact("fact_procurement", "promised_date_key")
RETURNS = Fact("fact_returns", "return_date_key")
PRODUCTS = Fact("dim_product", None)
VENDOR_MONTHS = Fact("fact_orders", "month_end", vendor_months, ("vendor_key",))
