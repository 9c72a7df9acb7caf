import os
import re
from pathlib import Path

import duckdb
import pytest

from quayline.session import build_session
from quayline.sources import files
from quayline.sources.schemas import DDL, LOOKUP_TABLES, get_column_names

pytest.register_assert_rewrite("tests.support")

NON_NULL_COLUMNS = {
    "landed_at",
    "warehouse_name",
    "kind",
    "question",
    "ts",
    "event_kind",
    "event_ts",
    "item_id",
}
UNIQUE_TABLES = {
    "dim_product",
    "dim_warehouse",
    "knowledge_docs",
    "eval_cases",
    "graph_questions",
    *LOOKUP_TABLES,
}
SKEWED_COLUMNS = {"customer_key", "vendor_key", "actor", "item_id"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Avoid truncating table paths and filters in recorded query plans.
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session's time zone, so the tests use one with daylight saving.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks once to mimic a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    """Create a data directory in which every table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in DDL:
        duckdb.read_parquet(f"{sample_dir}/{name}.parquet").limit(0).write_parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def rough_dir(spark, sample_dir, tmp_path_factory):
    """Copy the sample data with 4% more nulls, 10% of rows duplicated, and skewed keys covering a third of the rows."""
    data_dir = tmp_path_factory.mktemp("rough")
    for name in DDL:
        source, (key, *non_key_columns) = (
            f"'{sample_dir}/{name}.parquet'",
            get_column_names(name),
        )
        select_exprs = []
        for column in non_key_columns:
            expr = column
            bucket = f"hash({key}, '{column}') % 100"
            if column in SKEWED_COLUMNS:
                expr = (
                    f"if({bucket} > 66, (SELECT max({column}) FROM {source}), {expr})"
                )
            if column not in NON_NULL_COLUMNS:
                expr = f"if({bucket} < 4, NULL, {expr})"
            select_exprs.append(f"{expr} AS {column}")
        base_sql = f"SELECT {key}, {', '.join(select_exprs)} FROM {source}"
        duplicates_sql = (
            ""
            if name in UNIQUE_TABLES
            else f" UNION ALL {base_sql} WHERE hash({key}) % 10 = 0"
        )
        duckdb.sql(base_sql + duplicates_sql).write_parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture
def plans(spark):
    """Return a function that lists the physical plans the test has executed, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    def get_executed_plans() -> list[str]:
        executions = (
            status_store.execution(execution_id)
            for execution_id in range(first_id, get_latest_execution_id() + 1)
        )
        return [
            execution.get().physicalPlanDescription()
            for execution in executions
            if execution.isDefined()
        ]

    first_id = get_latest_execution_id() + 1
    return get_executed_plans


@pytest.fixture
def scans(plans):
    """Return a function that lists the file scans the test has executed, filtered by a path fragment."""

    def get_scans(path_fragment: str) -> list[str]:
        final_plans = (
            re.split(r"(?m)^\+- == Initial Plan ==", plan)[0] for plan in plans()
        )
        return [
            line
            for plan in final_plans
            for line in plan.splitlines()
            if "FileScan" in line and path_fragment in line
        ]

    return get_scans


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the next commit matching a path fragment fail, simulating an interrupted job."""
    create_json = files.create_json

    def inject_failure(path_fragment: str) -> None:
        def failing_create_json(spark, path, document):
            if path_fragment not in path:
                return create_json(spark, path, document)
            monkeypatch.setattr(files, "create_json", create_json)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "create_json", failing_create_json)

    return inject_failure
