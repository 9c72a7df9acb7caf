"""Jobs must produce the same rows and counts when tasks fail partway through and are retried."""

from datetime import datetime

from pyspark import TaskContext

from quayline.operators.ranking import number_rows
from quayline.warehouse.cleaning import clean_tables, cleaned_table
from quayline.warehouse.staging import StagingArea
from quayline.warehouse.upsert import order_line_table
from tests.support import table, values

LINES = [
    {
        "order_line_key": number % 30,
        "landed_at": datetime(2017, 1, 1 + number // 30),
        "net_sales": 1.0,
        "is_late": 2,
    }
    for number in range(40)
]


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a lost executor, made up for the test")

    return df.coalesce(2).mapInArrow(yield_then_fail, df.schema)


def test_cleaning_does_not_double_count_rows_on_retry(spark, tmp_path):
    lines_df = table(spark, "fact_orders", LINES)
    tables = {"steady": lines_df, "shaky": fail_first_task_attempt(lines_df)}
    baseline, retried = clean_tables(spark, tables, list(tables), str(tmp_path))
    assert {**retried, "table_name": "steady"} == baseline
    assert cleaned_table(spark, str(tmp_path), "shaky").read().count() == 40
    assert (retried["rows_out"], retried["flags_set"], retried["flags_repaired"]) == (
        40,
        40,
        40 * retried["flag_columns"],
    )


def test_staging_and_merge_deduplicate_keys_on_retry(spark, tmp_path):
    lines_df = fail_first_task_attempt(table(spark, "fact_orders", LINES))
    load_stats = StagingArea(spark, str(tmp_path)).load_table("fact_orders", lines_df)
    assert [
        load_stats[name]
        for name in ("rows_in", "rows_duplicate", "rows_loaded", "amount")
    ] == [40, 10, 30, 30]
    target_table = order_line_table(spark, str(tmp_path / "lines"))
    target_table.merge(lines_df)
    assert values(target_table.read(), "order_line_key") == list(range(30))


def test_ranks_have_no_gaps_on_retry(spark):
    assert values(
        number_rows(fail_first_task_attempt(spark.range(99)), ["id"]), "id", "rank"
    ) == [(n, n + 1) for n in range(99)]
