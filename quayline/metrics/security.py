"""Role-based row-level security, driven by the user grants in the warehouse dimension."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.functions.core import or_zero, row_count
from quayline.functions.sales import revenue
from quayline.operators.combine import union_by_name
from quayline.operators.distinct import sums_and_distinct_counts
from quayline.sources.months import KeyRange
from quayline.sources.schemas import FACTS, get_column_names
from quayline.sources.tables import Tables, read_date_range

# Global roles can read every row. A scoped role can read the rows that match its warehouse on the scope column.
GLOBAL_ROLES = ("Exec_Global", "Finance_Global", "Procurement", "Analyst_Read")
SCOPED_ROLES = {"Warehouse_Mgr": "warehouse_key", "Region_Ops": "market_code"}

_WILDCARD = "*"
_SHARED_TABLES = ("dim_product", "dim_vendor", "dim_carrier")
_FACT_FILTERED_DIMENSIONS = {"dim_customer": "customer_key", "dim_region": "region_key"}


def build_entitlements(warehouses: DataFrame) -> DataFrame:
    """Return one row per ``user_name`` and ``role_code`` with its ``scope`` column and permitted ``scope_value``.

    Access fails closed: the value is null for unknown roles and for scoped roles with conflicting grants.
    """
    grants_df = warehouses.select(
        "warehouse_key", "market_code", F.inline("user_grants")
    ).dropna(subset=["user_principal_name", "role_code"])
    scope = scope_value = F.when(F.col("role_code").isin(*GLOBAL_ROLES), _WILDCARD)
    for role, column in SCOPED_ROLES.items():
        scope = scope.when(F.col("role_code") == role, column)
        scope_value = scope_value.when(
            F.col("role_code") == role, F.col(column).cast("string")
        )
    return grants_df.groupBy(
        F.lower("user_principal_name").alias("user_name"), "role_code"
    ).agg(
        scope.alias("scope"),
        F.when(F.min(scope_value) == F.max(scope_value), F.min(scope_value)).alias(
            "scope_value"
        ),
    )


def summarize_visibility(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the order line count, order count and revenue visible to each user in each of their roles.

    Lines are aggregated once per scope and then joined to users, so aggregation cost is independent of user count.
    """
    scope_exprs = [f"'{_WILDCARD}', '{_WILDCARD}'"]
    scope_exprs += [
        f"'{column}', CAST({column} AS STRING)" for column in SCOPED_ROLES.values()
    ]
    scoped_df = orders.selectExpr(
        "*",
        f"stack({len(scope_exprs)}, {', '.join(scope_exprs)}) AS (scope, scope_value)",
    )
    totals_df = sums_and_distinct_counts(
        scoped_df,
        ["scope", "scope_value"],
        "order_id",
        {"orders": None},
        visible_lines=row_count(),
        revenue=revenue(),
    )
    visibility_df = build_entitlements(warehouses).join(
        totals_df, ["scope", "scope_value"], "left"
    )
    metric_columns = (
        or_zero(name).alias(name) for name in ("visible_lines", "orders", "revenue")
    )
    return visibility_df.select("user_name", "role_code", *metric_columns)


def filter_tables_for_user(
    tables: Mapping[str, DataFrame], user: str | None = None, role: str | None = None
) -> Tables:
    """Apply row-level security for one or all of a user's roles. Defaults to the session user and all roles.

    Any query or metric can run on the result. Users without a grant get empty tables, and the grants column is
    always dropped. A scoped role can read the facts and warehouses in its scope, the customers and regions those
    facts reference, and the shared product, vendor and carrier dimensions. All other tables are empty for it.
    """
    user_name = F.lower(F.current_user() if user is None else F.lit(user))
    entitlements_df = build_entitlements(tables["dim_warehouse"]).where(
        (F.col("user_name") == user_name) & F.col("scope_value").isNotNull()
    )
    if role is not None:
        entitlements_df = entitlements_df.where(F.col("role_code") == role)
    # Collects at most one row per known role. Filtering on literals enables predicate pushdown.
    scopes = dict(entitlements_df.select("scope", "scope_value").collect())

    def read_filtered_table(table: str, key_range: KeyRange | None = None) -> DataFrame:
        df = (
            read_date_range(tables, table, key_range) if key_range else tables[table]
        ).drop("user_grants")
        if _WILDCARD in scopes or (scopes and table in _SHARED_TABLES):
            return df
        if join_key := _FACT_FILTERED_DIMENSIONS.get(table):
            fact_keys_df = union_by_name(
                read_filtered_table(fact).select(join_key)
                for fact in FACTS
                if join_key in get_column_names(fact)
            )
            return df.join(fact_keys_df.distinct(), join_key, "left_semi")
        predicates = (
            F.col(column) == value
            for column, value in scopes.items()
            if column in df.columns
        )
        return df.where(reduce(or_, predicates, F.lit(False)))

    return Tables(read_filtered_table, open_range=read_filtered_table)
