"""Tests for monthly partitioning of fact tables and partition pruning by date range."""

import re
from datetime import date

import pytest

from quayline.metrics.evaluation import evaluate
from quayline.metrics.security import build_entitlements, filter_tables_for_user
from quayline.sources.months import KeyRange
from quayline.sources.tables import open_tables, read_date_range
from quayline.warehouse.cleaning import clean_tables, cleaned_table
from quayline.warehouse.loading import Warehouse
from tests.support import assert_same_rows, make_star_tables, values

MARCH = date(2017, 3, 1), date(2017, 3, 31)
MARCH_KEYS = KeyRange("order_date_key", 20170301, 20170331)


def loaded(spark, base_dir, tables, *table_names):
    clean_tables(spark, tables, table_names, str(base_dir / "cleaned"))
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    warehouse.load(
        {
            name: cleaned_table(spark, str(base_dir / "cleaned"), name)
            for name in table_names
        }
    )
    return warehouse


def scanned_months(df):
    return sorted(
        {
            int(month)
            for path in df.inputFiles()
            for month in re.findall(r"part=(\d+)", path)
        }
    )


@pytest.fixture(scope="module")
def warehouse(spark, small_dir, tmp_path_factory):
    table_names = "fact_orders", "fact_shipments", "dim_warehouse"
    return loaded(
        spark,
        tmp_path_factory.mktemp("months"),
        open_tables(spark, small_dir),
        *table_names
    )


def test_invalid_months_use_default_partition_and_files_are_sorted_by_date(
    spark, tmp_path
):
    keys = [None, -1, 20170230, 20170303, 20170309, 20170320, 20171301, 201703011]
    lines = [{"order_date_key": key} for key in reversed(keys)]
    table = loaded(
        spark, tmp_path, make_star_tables(spark, fact_orders=lines), "fact_orders"
    ).table("fact_orders")
    assert table.partitions() == ["0", "201702", "201703"] and table.is_intact()
    assert values(table.read(), "order_date_key") == keys
    assert [row.order_date_key for row in table.read(["201703"]).collect()] == keys[3:6]


def test_empty_fact_table_returns_no_rows_for_date_range(spark, tmp_path):
    warehouse = loaded(spark, tmp_path, make_star_tables(spark), "fact_orders")
    assert warehouse.table("fact_orders").note()["rows_out"] == 0
    assert read_date_range(warehouse.tables(), "fact_orders", MARCH_KEYS).count() == 0


@pytest.mark.parametrize(
    "between, months", [(MARCH, [201703]), ((date(1990, 1, 1), date(1990, 2, 1)), [])]
)
def test_report_date_range_prunes_partitions(
    spark, small_dir, warehouse, between, months
):
    report_df, expected_df = (
        evaluate(tables, ["revenue"], period="week", between=between)
        for tables in (warehouse.tables(), open_tables(spark, small_dir))
    )
    assert scanned_months(report_df) == months
    assert_same_rows(report_df.collect(), expected_df.collect())


def test_range_on_non_partition_key_returns_all_matching_rows(
    spark, small_dir, warehouse
):
    ship_date_range = MARCH_KEYS._replace(key="ship_date_key")
    actual, expected = (
        values(
            read_date_range(tables, "fact_shipments", ship_date_range), "order_date_key"
        )
        for tables in (warehouse.tables(), open_tables(spark, small_dir))
    )
    assert actual == expected and min(filter(None, actual)) < MARCH_KEYS.first


def test_date_range_read_respects_table_override(warehouse):
    tables = warehouse.tables()
    tables["fact_orders"] = tables["fact_orders"].where("is_late = 1")
    assert set(
        values(read_date_range(tables, "fact_orders", MARCH_KEYS), "is_late")
    ) == {1}


def test_date_range_read_enforces_row_level_security(warehouse):
    tables = warehouse.tables()
    grants_df = build_entitlements(tables["dim_warehouse"]).where(
        "scope = 'market_code' AND scope_value IS NOT NULL"
    )
    user_tables = filter_tables_for_user(
        tables, *values(grants_df, "user_name", "role_code")[0]
    )
    march_df = read_date_range(user_tables, "fact_orders", MARCH_KEYS)
    assert scanned_months(march_df) == [201703]
    assert (
        0
        < march_df.count()
        < read_date_range(tables, "fact_orders", MARCH_KEYS).count()
    )
    assert (
        march_df.count()
        == user_tables["fact_orders"]
        .where("order_date_key BETWEEN 20170301 AND 20170331")
        .count()
    )
    assert (
        read_date_range(
            filter_tables_for_user(tables, "nobody"), "fact_orders", MARCH_KEYS
        ).count()
        == 0
    )
