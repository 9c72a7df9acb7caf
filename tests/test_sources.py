from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayline import session
from quayline.kpis.queries import exec_kpis
from quayline.sources import files
from quayline.sources.reports import write_snapshot, write_summary
from quayline.sources.stored import StoredTable
from quayline.sources.workspace import (
    resolve_output_dir,
    materialize,
    get_checkpoint_dir,
)
from tests.support import executed_plan, make_df, read_json, values


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(exec_kpis(spark, small_dir))
    assert "GreaterThan(is_revenue,0)" in plan
    assert "customer_key" not in plan


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert resolve_output_dir(spark, "job").startswith(checkpoint_dir)
    assert resolve_output_dir(spark, "job") != resolve_output_dir(spark, "job")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_interrupted_replace_preserves_previous_rows(
    spark, tmp_path, stop_before_commit
):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(2))
    stop_before_commit("commits")
    with pytest.raises(InterruptedError):
        stored_table.replace(spark.range(5))
    assert values(stored_table.read(), "id") == [0, 1]
    stored_table.replace(stored_table.read().select((F.col("id") + 1).alias("id")))
    assert (stored_table.version(), values(stored_table.read(), "id")) == (2, [1, 2])


def test_replace_partitions_overwrites_or_drops_only_affected_partitions(
    spark, tmp_path
):
    stored_table = StoredTable(spark, str(tmp_path))
    partition_expr = F.col("id") % 3
    stored_table.replace_partitions(spark.range(6), partition_expr)
    untouched_files = stored_table.read(["2"]).inputFiles()
    stored_table.replace_partitions(spark.range(9, 10), partition_expr, replaced=["1"])
    assert values(stored_table.read(), "id") == [2, 5, 9]
    assert (stored_table.partitions(), stored_table.read().columns) == (
        ["0", "2"],
        ["id"],
    )
    assert stored_table.read(["2"]).inputFiles() == untouched_files
    assert stored_table.read(["1"]).count() == 0


def test_version_returns_latest_commit(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    for version in range(1, 20):
        (tmp_path / "commits" / f"{version:010d}.json").touch()
        assert StoredTable(spark, str(tmp_path)).version() == version


def test_commit_does_not_overwrite_existing_commit(spark, tmp_path):
    path = str(tmp_path / "1.json")
    files.create_json(spark, path, "first")
    with pytest.raises(FileExistsError):
        files.create_json(spark, path, "second")
    assert files.read_json(spark, path) == "first"


def test_summary_and_snapshots_match_input_rows(spark, tmp_path):
    df = make_df(spark, "name string, x double", [("Zürich", 1.5), ("none", None)])
    result_df = write_summary(
        df, str(tmp_path / "a.json"), lambda rows: {"total": len(rows)}
    )
    assert result_df.collect() == df.collect()
    assert read_json(tmp_path / "a.json") == {
        "total": 2,
        "rows": [row.asDict() for row in df.collect()],
    }
    for _ in range(2):
        write_snapshot(df, str(tmp_path / "b"))
    snapshots = [
        spark.read.json(str(snapshot)) for snapshot in (tmp_path / "b").iterdir()
    ]
    assert [values(snapshot, "name", "x") for snapshot in snapshots] == [
        values(df, "name", "x")
    ] * 2


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "table").write_bytes(bytes(5000))
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 10)
    isolated_session = spark.newSession()
    session.tune_shuffle_partitions(isolated_session, str(tmp_path))
    assert isolated_session.conf.get(session.SHUFFLE_PARTITIONS) == "8"
    isolated_session.conf.unset(session.SHUFFLE_PARTITIONS)
    session.tune_shuffle_partitions(isolated_session, str(tmp_path))
    assert isolated_session.conf.get(session.SHUFFLE_PARTITIONS) == "500"
