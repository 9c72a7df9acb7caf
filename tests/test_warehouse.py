import hashlib
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from quayline.functions.core import content_hash
from quayline.sources.schemas import get_column_names
from quayline.sources.tables import open_exports
from quayline.sources.transfer import copy_files
from quayline.warehouse.calendar_table import order_calendar, with_reporting_attributes
from quayline.warehouse.cleaning import clean, clean_tables, cleaned_table
from quayline.warehouse.landing import land_extracts
from quayline.warehouse.loading import Warehouse
from quayline.warehouse.reporting import ReportingStore, conform_schema
from quayline.warehouse.staging import REVENUE_VIEW, StagingArea
from quayline.warehouse.upsert import order_line_table
from tests.support import (
    by_key,
    make_df,
    read_json,
    make_star_tables,
    table,
    values,
    write_extracts,
    write_file,
)


def test_landing_copies_only_changed_files(spark, tmp_path):
    source = tmp_path / "in box"
    target = tmp_path / "100% landed"
    names = ["dim_product", "dim_customer"]
    write_extracts(source, dim_product=[{"product_key": 1}])

    def land_and_list_skipped():
        landing = land_extracts(spark, str(source), str(target), names)
        return [name for name in names if landing.skipped(name)]

    assert land_and_list_skipped() == []
    assert land_and_list_skipped() == names
    write_file(source / "dim_product.parquet", "dim_product", [{"product_key": 2}])
    assert land_and_list_skipped() == ["dim_customer"]
    content = (source / "dim_product.parquet").read_bytes()
    manifest = read_json(target / "manifest.json")
    assert (target / "dim_product.parquet").read_bytes() == content
    assert (manifest["copied"], manifest["skipped"]) == (1, 1)
    assert by_key(spark.read.json(str(target / manifest["entries"])), "table")[
        "dim_product"
    ].asDict() == {
        "table": "dim_product",
        "name": "dim_product.parquet",
        "size": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        "skipped": False,
    }
    # Simulate a corrupt landed file, then a corrupt manifest.
    (target / "dim_customer.parquet").write_bytes(b"cut short")
    assert land_and_list_skipped() == ["dim_product"]
    (target / "manifest.json").write_bytes(b"\xff not json")
    assert land_and_list_skipped() == []


def test_interrupted_landing_recopies_only_overwritten_files(
    spark, tmp_path, monkeypatch
):
    def copy_then_fail(*args, **kwargs):
        copy_files(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def land_product(key):
        write_extracts(tmp_path / "source", dim_product=[{"product_key": key}])
        return land_extracts(
            spark,
            str(tmp_path / "source"),
            str(tmp_path / "landed"),
            ["dim_product", "dim_customer"],
        )

    land_product(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("quayline.warehouse.landing.copy_files", copy_then_fail)
        land_product(2)
    landing = land_product(1)
    assert landing.skipped("dim_customer") and values(
        landing.read("dim_product"), "product_key"
    ) == [1]


def test_staging_validates_source_in_one_pass(spark, tmp_path, small_dir, scans):
    StagingArea(spark, str(tmp_path)).load_table(
        "fact_orders", open_exports(spark, small_dir)["fact_orders"]
    )
    key_scan, full_scan = scans("fact_orders.parquet")
    assert (
        key_scan.endswith("struct<order_line_key:bigint>") and "net_sales" in full_scan
    )


def test_landed_table_contains_only_files_from_latest_extract(spark, tmp_path):
    for extract_name, parts in {
        "first": ["site=1/a", "site=2/b"],
        "second": ["site=2/b"],
    }.items():
        for part in parts:
            write_file(
                tmp_path / extract_name / "dim_product.parquet" / f"{part}.parquet",
                "dim_product",
                [{}],
            )
    first = land_extracts(
        spark, str(tmp_path / "first"), str(tmp_path / "landed"), ["dim_product"]
    )
    assert values(first.read("dim_product"), "site") == [1, 2]
    second = land_extracts(
        spark, str(tmp_path / "second"), str(tmp_path / "landed"), ["dim_product"]
    )
    assert values(second.read("dim_product"), "site") == [2]
    assert second.digest("dim_product") != first.digest("dim_product")


def test_cleaning_normalizes_flags_and_drops_all_null_rows(spark):
    flags_df = make_df(
        spark,
        "is_a int, b_flag boolean, n int",
        [(2, True, -1), (-1, False, 2), (None, None, None)],
    )
    assert values(clean(flags_df), *flags_df.columns) == [
        (0, 0, None),
        (0, 0, 2),
        (1, 1, -1),
    ]
    assert clean(clean(flags_df)).collect() == clean(flags_df).collect()
    no_flags_df = make_df(
        spark, "name string, x double", [(None, None), ("", None), (None, math.nan)]
    )
    assert clean(no_flags_df).count() == 2


def test_cleaning_reports_columns_and_skips_unchanged_sources(spark, tmp_path):
    tables = {"t": make_df(spark, "is_a int", [(2,)])}
    output_dir = str(tmp_path)
    for digest in ("old", "old", "new"):
        clean_tables(spark, tables, ["t"], output_dir, {"t": digest})
    assert cleaned_table(spark, output_dir, "t").version() == 2
    (entry,) = read_json(tmp_path / "cleaning_report.json")["tables"]
    assert (entry["columns"], entry["rows_out"], entry["flags_repaired"]) == (
        ["is_a"],
        1,
        1,
    )


def test_content_hash_depends_on_values_but_not_row_order(spark):
    def hash_rows(*rows):
        df = make_df(spark, "a int, b int", rows)
        return df.agg(content_hash(df)).first()[0]

    assert hash_rows((1, 2), (3, 4)) == hash_rows((3, 4), (1, 2))
    assert hash_rows((1, None)) != hash_rows((None, 1))
    assert hash_rows((1, 2), (1, 2)) != hash_rows((3, 4), (3, 4))


def test_interrupted_load_resumes_on_next_run(spark, tmp_path, stop_before_commit):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"))
    cleaned_dir = str(tmp_path / "cleaned")

    def load(row_count, **options):
        clean_tables(
            spark,
            {"a": spark.range(row_count), "b": spark.range(row_count)},
            ["a", "b"],
            cleaned_dir,
        )
        entries = warehouse.load(
            {name: cleaned_table(spark, cleaned_dir, name) for name in "ab"}, **options
        )
        return [(entry["load_mode"], entry["skipped"]) for entry in entries]

    assert load(2) == [("full", False)] * 2
    stop_before_commit("ware house/b")
    with pytest.raises(InterruptedError):
        load(3)
    assert load(3) == [("incremental", True), ("incremental", False)]
    assert [warehouse.tables()[name].count() for name in warehouse.table_names()] == [
        3,
        3,
    ]
    assert load(3, force=True) == [("full", False)] * 2


def test_staging_rejects_invalid_rows_and_loads_latest_valid_row_per_key(
    spark, tmp_path
):
    early = {"landed_at": datetime(2017, 1, 1)}
    late = {"landed_at": datetime(2017, 1, 2)}
    orders = [
        {"order_line_key": 1, "net_sales": 1.0, **early},
        {
            "order_line_key": 1,
            "net_sales": -2.03125,
            "is_revenue": 2,
            "profit_ratio": 9999.9999,
            **late,
        },
        {"order_line_key": 2, "net_sales": 10.0, **early},
        {"order_line_key": 2, "net_sales": 20.0, "profit_ratio": 9999.99996, **late},
        {"order_line_key": 3, "net_sales": math.nan, **early},
    ]
    purchases = [
        {"po_line_key": 1, "po_number": "é" * 40},
        {"po_line_key": 2, "po_number": "x" * 40 + " "},
    ]
    staging = StagingArea(spark, str(tmp_path))
    load_stats = staging.load(
        make_star_tables(spark, fact_orders=orders, fact_procurement=purchases)
    )[0]

    assert [
        load_stats[f"rows_{kind}"] for kind in ("in", "rejected", "duplicate", "loaded")
    ] == [5, 2, 1, 2]
    assert load_stats["amount"] == Decimal("7.9687")
    assert values(spark.table(REVENUE_VIEW), "net_sales") == [Decimal("-2.0313")]
    assert values(
        staging.rejects("fact_orders").read(), "order_line_key", "reason"
    ) == [
        (2, "profit_ratio does not fit decimal(8,4)"),
        (3, "net_sales does not fit decimal(14,4)"),
    ]
    assert values(staging.rejects("fact_procurement").read(), "reason") == [
        "po_number exceeds 40 characters"
    ]


def test_staging_reads_csv_exports(spark, tmp_path):
    # The second record has a deliberately malformed quantity.
    lines = [
        ",".join(get_column_names("fact_procurement")),
        '1,20170102,20170109,2017-01-02 08:30:00,5,6,7,1,"PO ""7"", rush",10,,12.5,7,true,EDI',
        "2,20170102,20170109,2017-01-02 08:30:00,5,6,7,1,PO-8,ten,,99,7,true,EDI",
    ]
    (tmp_path / "fact_procurement.csv").write_text("\n".join(lines))
    staging = StagingArea(spark, str(tmp_path / "staging"))
    load_stats = staging.load_table(
        "fact_procurement", open_exports(spark, str(tmp_path))["fact_procurement"]
    )
    assert (
        load_stats["rows_rejected"],
        load_stats["rows_loaded"],
        load_stats["amount"],
    ) == (1, 1, Decimal("12.5"))
    staged_df = staging.table("fact_procurement").read()
    assert values(staged_df, "po_number", "po_ts") == [
        ('PO "7", rush', datetime(2017, 1, 2, 8, 30))
    ]


def test_upserts_are_independent_of_batching_order_and_interruptions(
    spark, tmp_path, stop_before_commit
):
    rng = random.Random(3)
    records = [
        {
            "order_line_key": key * 1500,
            "landed_at": datetime(2017, 1, day),
            "quantity": day if key % 2 else None,
        }
        for key in range(-5, 25)
        for day in rng.choices(range(1, 6), k=3)
    ]
    records.sort(key=lambda row: row["landed_at"])
    latest_by_key = {row["order_line_key"]: tuple(row.values()) for row in records}
    rng.shuffle(records)
    batches = [table(spark, "fact_orders", records[start::3]) for start in range(3)]

    target_table = order_line_table(spark, str(tmp_path))
    target_table.merge(batches[0])
    stop_before_commit("commits")
    with pytest.raises(InterruptedError):
        target_table.merge(batches[1])
    for batch_df in (batches[1], batches[2], batches[0], batches[0].limit(0)):
        target_table.merge(batch_df)
    assert values(
        target_table.read(), "order_line_key", "landed_at", "quantity"
    ) == sorted(latest_by_key.values())
    assert (target_table.storage.version(), target_table.read().columns) == (
        3,
        get_column_names("fact_orders"),
    )

    dirs_before = set(target_table.storage.folders())
    target_table.merge(
        table(
            spark,
            "fact_orders",
            [{"order_line_key": 1500, "landed_at": datetime(2018, 1, 1)}],
        )
    )
    assert (
        len(dirs_before) > 1
        and len(dirs_before - set(target_table.storage.folders())) == 1
    )
    assert by_key(target_table.read(), "order_line_key")[1500].quantity is None


def test_reporting_names_and_types(spark):
    conformed_df = conform_schema(
        make_df(spark, "co2_kg double, days_delay smallint, is_late int", [(1.0, 2, 2)])
    )
    assert conformed_df.dtypes == [
        ("Co2Kg", "double"),
        ("DaysDelay", "bigint"),
        ("IsLate", "boolean"),
    ]


def test_refresh_replaces_only_date_range_and_undated_rows(spark, tmp_path):
    def make_orders_df(amount, *days):
        lines = [
            {"order_ts": day and datetime(2017, *day), "net_sales": amount}
            for day in days
        ]
        return table(spark, "fact_orders", lines)

    store = ReportingStore(spark, str(tmp_path))
    initial_df = make_orders_df(1.0, (1, 5), (2, 9), (2, 10), (3, 5), (4, 2), None)
    updated_df = make_orders_df(2.0, (1, 5), (2, 10), (4, 2), None)
    store.refresh_table(
        "fact_orders", initial_df, datetime(2017, 1, 1), datetime(2018, 1, 1)
    )
    january_files = store.table("fact_orders").read(["2017-01"]).inputFiles()
    store.refresh_table(
        "fact_orders", updated_df, datetime(2017, 2, 10), datetime(2017, 4, 2)
    )

    assert values(store.table("fact_orders").read(), "OrderTs", "NetSales") == [
        (None, 2.0),
        (datetime(2017, 1, 5), 1.0),
        (datetime(2017, 2, 9), 1.0),
        (datetime(2017, 2, 10), 2.0),
        (datetime(2017, 4, 2), 1.0),
    ]
    assert store.table("fact_orders").read(["2017-01"]).inputFiles() == january_files


def test_calendar_attributes(spark):
    calendar_df = order_calendar(
        table(
            spark,
            "fact_orders",
            [{"order_date_key": 20160101}, {"order_date_key": 20161231}],
        )
    )
    days = by_key(
        with_reporting_attributes(calendar_df, 7, {date(2016, 12, 25): "Christmas"}),
        "date_key",
    )
    assert len(days) == 366 and not days[20160229].is_partial_year
    assert (
        days[20160630].fiscal_year,
        days[20160630].fiscal_month,
        days[20160630].is_quarter_end,
    ) == (2016, 12, True)
    assert (
        days[20160701].fiscal_year,
        days[20160701].fiscal_quarter,
        days[20160701].season,
    ) == (2017, 1, "Summer")
    christmas = days[20161225]
    assert (christmas.holiday_name, christmas.day_name, christmas.season) == (
        "Christmas",
        "Sunday",
        "Winter",
    )
    assert (days[20161226].is_holiday, days[20161226].year_quarter) == (
        False,
        "2016-Q4",
    )
