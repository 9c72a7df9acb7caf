"""Run a corpus query from the command line: ``python -m quayline.llm QUERY --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayline.llm import queries
from quayline.session import build_session, tune_shuffle_partitions

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_main_text,
        queries.toxicity_severity,
        queries.bpe_round_trip,
        queries.document_languages,
        queries.balanced_shards,
        queries.benchmark_contamination,
        queries.exact_copies,
        queries.near_copies,
        queries.token_file_round_trip,
        queries.suffix_tree_scores,
    )
}
QUERIES_WITH_STORAGE = ("exact_copies", "token_file_round_trip")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m quayline.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder of tables")
    parser.add_argument(
        "--out",
        help=f"where {' and '.join(QUERIES_WITH_STORAGE)} keep their state or files",
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    args = parser.parse_args(argv)
    if args.out and args.query not in QUERIES_WITH_STORAGE:
        parser.error(f"{args.query} stores nothing, so it takes no --out")
    spark = spark or build_session()
    tune_shuffle_partitions(spark, args.data)
    result = QUERIES[args.query](
        spark, args.data, **({"out_dir": args.out} if args.out else {})
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
