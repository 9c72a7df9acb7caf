"""Command-line interface for Quayline."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from quayline.guard.console import DEFAULT_ROW_LIMIT, SqlConsole
from quayline.kpis.dictionary import METRIC_ENTRIES
from quayline.kpis.views import register_views
from quayline.metrics.catalogue import METRIC_GROUPS
from quayline.metrics.evaluation import evaluate
from quayline.metrics.glossary import describe
from quayline.metrics.model import DIMENSIONS
from quayline.metrics.periods import GRAINS
from quayline.metrics.security import filter_tables_for_user
from quayline.metrics.variants import BASES, PERIOD_VARIANTS, VARIANCE_VIEWS, Pick
from quayline.plans.investigation import investigate
from quayline.plans.refresh import warehouse_refresh
from quayline.plans.training import model_training_run
from quayline.session import build_session, tune_shuffle_partitions
from quayline.sources.literals import literal_frame
from quayline.sources.schemas import STAR_TABLES
from quayline.sources.tables import Tables, open_tables
from quayline.streaming.runtime import Pace

QUERY_MODULES = (
    "plans.refresh",
    "plans.training",
    "plans.investigation",
    "plans.brief",
    "warehouse.queries",
    "quality.queries",
    "kpis.queries",
    "metrics.queries",
    "decisions.queries",
    "ml.queries",
    "knowledge.queries",
    "guard.queries",
    "graph.queries",
    "streaming.queries",
)
DEFAULT_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command, creating a Spark session if none is provided.

    The exit code is 1 for a failed quality gate or a rejected SQL statement, and 2 for invalid arguments.
    """
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _print_catalog()
        return 0
    spark = spark or build_session(options.master, dict(options.conf))
    tune_shuffle_partitions(spark, options.data)
    return options.run(spark, options)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions whose only required parameters are ``spark`` and ``data_dir``, by name."""
    queries = {}
    for module in (
        importlib.import_module(f"quayline.{name}") for name in QUERY_MODULES
    ):
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def _print_catalog() -> None:
    print("Queries")
    for name, query in discover_queries().items():
        print(f"  {name:<32} {inspect.getdoc(query).splitlines()[0]}")
    print("Governed KPIs")
    for entry in METRIC_ENTRIES:
        print(f"  {entry.metric_id:<32} {entry.definition} ({entry.unit})")
    for subject, metrics in METRIC_GROUPS.items():
        print(f"Metrics: {subject}")
        for name in metrics:
            unit, definition = describe(name)
            print(f"  {name:<32} {definition} ({unit})")


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    result_df = warehouse_refresh(
        spark, options.data, options.out, options.force, options.as_of
    )
    _output_result(result_df, options)
    return 0 if result_df.first()["gate_passed"] else 1


def _train(spark: SparkSession, options: argparse.Namespace) -> int:
    return _output_result(model_training_run(spark, options.data, options.out), options)


def _query(spark: SparkSession, options: argparse.Namespace, **fixed: Any) -> int:
    query = discover_queries()[options.name]
    kwargs = {name: _parse_param_value(text) for name, text in options.set}
    valid_params = list(inspect.signature(query).parameters)[2:]
    if unknown_params := sorted(set(kwargs).difference(valid_params)):
        print(
            f"{options.name} has no {unknown_params[0]!r}; its parameters: {', '.join(valid_params) or 'none'}",
            file=sys.stderr,
        )
        return 2
    if options.out and "out_dir" in valid_params:
        kwargs["out_dir"] = options.out
    return _output_result(query(spark, options.data, **kwargs, **fixed), options)


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    trigger_config = Pace(options.every, options.files_per_batch)
    return _query(spark, options, pace=trigger_config)


def _metrics(spark: SparkSession, options: argparse.Namespace) -> int:
    metric_specs = {
        name: Pick(name, options.variant, options.basis, options.view)
        for name in options.names
    }
    filters = {dimension: members.split(",") for dimension, members in options.where}
    metrics_df = evaluate(
        _load_accessible_tables(spark, options),
        metric_specs,
        options.by,
        options.period,
        filters,
        options.between,
    )
    return _output_result(metrics_df.orderBy(*metrics_df.columns), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    tables = _load_accessible_tables(spark, options)
    register_views(tables)
    console = SqlConsole(spark, {name: tables[name] for name in STAR_TABLES})
    result = console.submit(options.statement, limit=options.limit)
    if result.rows is None:
        print(result.error, file=sys.stderr)
        return 1
    return _output_result(result.rows, options, shown_rows=options.limit)


def _ask(spark: SparkSession, options: argparse.Namespace) -> int:
    question_df = literal_frame(
        spark,
        [{"case_id": "1", "question": options.question}],
        "case_id string, question string",
    )
    return _output_result(
        investigate(question_df, open_tables(spark, options.data), options.hold),
        options,
        vertical=True,
    )


def _load_accessible_tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    tables = open_tables(spark, options.data)
    return filter_tables_for_user(tables, options.user) if options.user else tables


def _output_result(
    df: DataFrame,
    options: argparse.Namespace,
    shown_rows: int = DEFAULT_DISPLAY_ROWS,
    vertical: bool = False,
) -> int:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(shown_rows, truncate=False, vertical=vertical)
    return 0


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_param_value(text: str) -> Any:
    """Parse a parameter as JSON, falling back to a string. ISO dates and timestamps are converted recursively."""
    with suppress(ValueError):
        return _with_dates(json.loads(text))
    return _with_dates(text)


def _with_dates(value: Any) -> Any:
    if isinstance(value, list):
        return list(map(_with_dates, value))
    if isinstance(value, dict):
        return {_with_dates(key): _with_dates(item) for key, item in value.items()}
    if isinstance(value, str) and "-" in value:
        for parse in (date.fromisoformat, datetime.fromisoformat):
            with suppress(ValueError):
                return parse(value)
    return value


def _metric_name(name: str) -> str:
    if not any(name in metrics for metrics in METRIC_GROUPS.values()):
        raise argparse.ArgumentTypeError(
            f"unknown metric {name!r}; 'quayline list' names them all"
        )
    return name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayline", description="Supply-chain decision analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name all queries and metrics")

    def add_command(
        name: str, handler: Callable[..., int], help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of extracts called <name>.parquet, or a warehouse",
        )
        subparser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet, instead of showing its first rows",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            type=_pair,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "land, clean, load and check the warehouse; exits 1 if the gate fails",
    )
    refresh_parser.add_argument(
        "--out", required=True, help="folder of the warehouse and its reports"
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="reload unchanged tables too"
    )
    refresh_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="day to report freshness for"
    )

    train_parser = add_command("train", _train, "retrain and register the four models")
    train_parser.add_argument(
        "--out", required=True, help="folder of the model registry"
    )

    query_parser = add_command("query", _query, "run a named query")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--out", help="folder for the tables and reports that the query stores"
    )

    stream_parser = add_command("stream", _stream, "run or resume a streaming job")
    stream_parser.add_argument(
        "name",
        choices=[name for name in discover_queries() if name.endswith("_stream")],
    )
    stream_parser.add_argument(
        "--out", required=True, help="folder of the job's progress and results"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    for subparser in (query_parser, stream_parser):
        subparser.add_argument(
            "--set", type=_pair, action="append", default=[], metavar="PARAMETER=VALUE"
        )

    metrics_parser = add_command("metrics", _metrics, "evaluate metrics by name")
    metrics_parser.add_argument("names", nargs="+", type=_metric_name, metavar="METRIC")
    metrics_parser.add_argument("--by", nargs="+", choices=DIMENSIONS, default=[])
    metrics_parser.add_argument("--period", choices=GRAINS)
    metrics_parser.add_argument(
        "--where", type=_pair, action="append", default=[], metavar="DIMENSION=A,B"
    )
    metrics_parser.add_argument(
        "--between", nargs=2, type=date.fromisoformat, metavar=("FIRST_DAY", "LAST_DAY")
    )
    metrics_parser.add_argument("--variant", choices=PERIOD_VARIANTS, default="current")
    metrics_parser.add_argument("--basis", choices=BASES, default="net")
    metrics_parser.add_argument("--view", choices=VARIANCE_VIEWS, default="actual")

    sql_parser = add_command(
        "sql", _sql, "run a read-only statement over the tables and KPI views"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--limit", type=int, default=DEFAULT_ROW_LIMIT)
    for subparser in (metrics_parser, sql_parser):
        subparser.add_argument(
            "--user", help="use only the rows that this user may see"
        )

    ask_parser = add_command("ask", _ask, "investigate a business question")
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--hold", action="store_true", help="mark the actions as awaiting approval"
    )
    return parser
