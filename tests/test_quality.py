import json
import math
import re
from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayline.quality import queries
from quayline.quality.contracts import Contract, check_contracts, check_freshness
from quayline.quality.enforcement import ContractGate
from quayline.quality.profile import PROFILED_TABLES, approximate_profile, exact_profile
from quayline.sources.schemas import get_column_names
from tests.support import (
    by_key,
    make_df,
    read_json,
    table,
    values,
    write_extracts,
    write_file,
)


def read_column_values(data_dir, table_name, column):
    return pq.read_table(f"{data_dir}/{table_name}.parquet", columns=[column])[
        column
    ].to_pylist()


def test_missing_tables_and_columns_fail_contract_checks(spark):
    contracts = [
        Contract("sales", "id", ["id", "site", "is_a"], ["is_a"], {"site": "sites"}),
        Contract("absent", "id", ["id"]),
    ]
    checks_df = check_contracts(
        spark,
        {"sales": make_df(spark, "id int, site int", [(1, 1), (None, 1)])},
        contracts,
    )
    assert values(checks_df, *checks_df.columns) == [
        ("absent", "primary_key_unique", None, False),
        ("absent", "required_columns", 1, False),
        ("sales", "fk_site", None, False),
        ("sales", "flag_is_a_01", None, False),
        ("sales", "primary_key_unique", 1, False),
        ("sales", "required_columns", 1, False),
    ]


def test_contract_report_has_status_per_table(spark, tmp_path):
    write_file(tmp_path / "dim_customer.parquet", "dim_customer", [{"customer_key": 1}])
    queries.contract_checks(spark, str(tmp_path), str(tmp_path))
    statuses = read_json(tmp_path / "contracts.json")["tables"]
    assert statuses == {
        "fact_orders": False,
        "fact_shipments": False,
        "fact_inventory": False,
        "dim_customer": True,
    }


@pytest.fixture
def contracted(spark, tmp_path):
    """Write customer and region tables, and a contract whose foreign key references a differently named column."""
    countries = {1: "Norvé", 2: "Norve", None: None}
    customers = [
        {"customer_key": key, "bill_to_country": country}
        for key, country in countries.items()
    ]
    write_file(
        tmp_path / "dim_customer.parquet", "dim_customer", [*customers, customers[1]]
    )
    write_file(
        tmp_path / "dim_region.parquet", "dim_region", [{"country_name": "Norvé"}] * 2
    )
    foreign_keys = {"bill_to_country": "dim_region.country_name"}
    (tmp_path / "contracts").mkdir()
    (tmp_path / "contracts" / "customers.json").write_text(
        json.dumps(
            {
                "table": "dim_customer",
                "primary_key": "customer_key",
                "foreign_keys": foreign_keys,
            }
        )
    )
    return {
        "data_dir": str(tmp_path),
        "out_dir": str(tmp_path / "out"),
        "contracts_dir": str(tmp_path / "contracts"),
    }


def test_loads_contracts_from_files(spark, contracted):
    checks = values(
        queries.contract_checks(spark, **contracted), "check_name", "violations"
    )
    assert checks == [
        ("fk_bill_to_country", 2),
        ("primary_key_unique", 2),
        ("required_columns", 0),
    ]


def test_rows_are_published_or_quarantined_when_other_contracts_are_invalid(
    spark, tmp_path, contracted
):
    # These three contracts are intentionally invalid.
    (tmp_path / "contracts" / "cut_short.json").write_text('{"table": ')
    (tmp_path / "contracts" / "no_column.json").write_text(
        '{"table": "dim_region", "primary_key": "id"}'
    )
    (tmp_path / "contracts" / "no_table.json").write_text(
        '{"table": "absent", "primary_key": "id"}'
    )
    for _ in range(2):
        counts_df = queries.contract_file_enforcement(spark, **contracted)
    both_checks = "fk_bill_to_country,primary_key"
    assert values(counts_df, "failed_checks", "row_count") == [
        ("", 1),
        (both_checks, 2),
        ("primary_key", 1),
    ]
    gate = ContractGate(spark, contracted["out_dir"])
    assert gate.published("customers").columns == get_column_names("dim_customer")
    assert values(gate.quarantined("customers"), "bill_to_country") == [
        None,
        "Norve",
        "Norve",
    ]
    results = read_json(tmp_path / "out" / "enforcement.json")["contracts"]
    assert (
        not any(result["passed"] for result in results)
        and "is not a contract" in results[1]["problem"]
    )
    assert [result["problem"] for result in results[2:]] == [
        "missing: dim_region.id",
        "missing: absent",
    ]


@pytest.mark.parametrize(
    ("day", "lag", "passed"), [(1, -1, True), (5, 3, True), (6, 4, False)]
)
def test_freshness_threshold_is_inclusive(spark, day, lag, passed):
    tables = {"t": make_df(spark, "k int", [(20170102,), (20170231,)])}
    result_df = check_freshness(
        tables, [Contract("t", "k", event_date="k", max_lag_days=3)], date(2017, 1, day)
    )
    assert values(result_df, "lag_days", "passed") == [(lag, passed)]


def test_quality_snapshot_reports_schema_drift_and_incidents(spark, tmp_path):
    keys = dict.fromkeys(
        ["order_line_key", "order_id", "customer_key", "product_key", "warehouse_key"],
        1,
    )
    orders_df = table(
        spark,
        "fact_orders",
        [keys | {"order_ts": datetime(2018, 2, 1), "net_sales": 1.0}],
    ).fillna(0)
    orders_df.withColumnRenamed("vendor_key", "supplier").write.parquet(
        str(tmp_path / "fact_orders.parquet")
    )
    checks = by_key(
        queries.quality_score(spark, str(tmp_path), str(tmp_path)), "check_name"
    )
    snapshot = read_json(tmp_path / "quality.json")
    assert snapshot["schema_drift"] == {
        "added": ["supplier"],
        "removed": ["vendor_key"],
    }
    assert snapshot["incidents"] == [
        {"check": "schema_drift", "observed": 2},
        {"check": "null_vendor_key", "observed": 100},
    ]
    assert tuple(checks["extract_complete"]) == (
        "extract_complete",
        -1,
        True,
        pytest.approx(100 * 9 / 11),
    )


def test_catalog_is_written_as_json_and_markdown(spark, small_dir, tmp_path):
    queries.table_catalog(spark, small_dir, str(tmp_path))
    assert len(read_json(tmp_path / "catalog.json")["rows"]) == 8
    assert (tmp_path / "catalog.md").read_text().count("personal data") == 1


def test_exact_profile_matches_direct_calculation(spark, rough_dir):
    profile = by_key(
        queries.column_profile(spark, rough_dir), "table_name", "column_name"
    )
    assert set(profile) == {
        (name, column) for name in PROFILED_TABLES for column in get_column_names(name)
    }
    for key, row in profile.items():
        cells = read_column_values(rough_dir, *key)
        non_null = [cell for cell in cells if cell is not None]
        null_count = len(cells) - len(non_null)
        assert (row.row_count, row.null_count, row.distinct_count) == (
            len(cells),
            null_count,
            len(set(non_null)),
        ), key
        assert row.null_pct == pytest.approx(100 * null_count / len(cells))
        is_numeric = type(non_null[0]) in (int, float)
        expected_stats = (
            (min(non_null), max(non_null), pytest.approx(np.mean(non_null)))
            if is_numeric
            else (None,) * 3
        )
        assert (row.min_value, row.max_value, row.mean_value) == expected_stats, key


def test_exact_profile_distinguishes_near_equal_values(spark):
    rows = [
        (2**60, 0.0, "a", Decimal(10**20), [1], None),
        (2**60 + 1, -0.0, "a ", Decimal(10**20 + 1), [1], None),
    ]
    df = make_df(
        spark,
        "id bigint, zero double, name string, money decimal(30), list array<int>, gap int",
        rows,
    )
    profile = by_key(
        exact_profile({"odd": df, "empty": df.limit(0)}), "table_name", "column_name"
    )
    assert [profile["odd", name].distinct_count for name in df.columns] == [
        2,
        1,
        2,
        2,
        1,
        0,
    ]
    assert tuple(profile["empty", "id"])[3:] == (0, 0, None, 0, None, None, None)


def test_exact_profile_scales_partitions_with_cell_count(
    spark, tmp_path, plans, monkeypatch
):
    monkeypatch.setattr("quayline.quality.profile.CELLS_PER_PARTITION", 100)
    keys = [*range(-100, 100), -(2**63), 2**63 - 1, 63, None]
    data_dir = write_extracts(tmp_path, fact_orders=[{"order_id": key} for key in keys])
    stats = by_key(
        queries.column_profile(spark, data_dir), "table_name", "column_name"
    )["fact_orders", "order_id"]
    assert (
        stats.null_count,
        stats.distinct_count,
        stats.min_value,
        stats.max_value,
    ) == (1, 202, -(2.0**63), 2.0**63)
    partition_counts = re.findall(
        r"hashpartitioning\(place#\d+, \w+#\d+L?, (\d+)\)", "".join(plans())
    )
    assert min(map(int, partition_counts)) > 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_approximate_profile_is_within_error_tolerance(spark, rough_dir):
    profile = by_key(
        queries.column_profile_approx(spark, rough_dir), "table_name", "column_name"
    )
    assert len(profile) == 35 + 32 + 21
    for key, row in profile.items():
        cells = read_column_values(rough_dir, *key)
        non_null = [cell for cell in cells if cell is not None]
        assert (row.row_count, row.null_count) == (
            len(cells),
            len(cells) - len(non_null),
        )
        assert row.distinct_estimate == pytest.approx(
            len(set(non_null)), rel=0.05, abs=2
        ), key
        if type(non_null[0]) in (int, float):
            numbers = np.array(non_null)
            assert row.median_estimate in numbers
            assert (
                min(
                    (numbers <= row.median_estimate).mean(),
                    (numbers >= row.median_estimate).mean(),
                )
                >= 0.49
            )
        else:
            assert row.median_estimate is None


def test_approximate_profile_without_finite_values(spark):
    df = spark.range(2).select(F.lit(math.inf).alias("x"))
    profile_df = approximate_profile({"empty": df.limit(0), "infinite": df})
    assert values(profile_df, *profile_df.columns) == [
        ("empty", "x", 0, 0, 0, None),
        ("infinite", "x", 2, 0, 1, None),
    ]
