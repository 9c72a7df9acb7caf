"""Check that every query with a reference SQL file matches DuckDB's result for that SQL."""

from pathlib import Path

import pytest

import quayline
from quayline.cli import QUERY_MODULES, discover_queries
from tests.support import assert_matches_sql

PACKAGES = {
    Path(quayline.__file__).parent / module.partition(".")[0]
    for module in QUERY_MODULES
}
SQL_FILES = sorted(path for package in PACKAGES for path in package.glob("sql/*.sql"))


@pytest.mark.parametrize("folder", ["rough_dir", "empty_dir"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, request, plans, folder, sql_file):
    data_dir = request.getfixturevalue(folder)
    result_df = discover_queries()[sql_file.stem](spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql_file.read_text(encoding="utf-8"))

    plan = "".join(plans())
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
