"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}
# Column names the operators use internally, which could collide with input columns.
CLASHING_NAMES = """_metadata _slice base_score both cell count digest document fingerprint group hash identity ids key
    kept label lot n_chars n_tokens node part position prediction rating row rows score severity shard size slot start
    stays template tokens toxic weight words""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  Words ",
    "ÉCOLE Straße İstanbul ΟΔΟΣ ǅ ﬁn e\u0301",
    "no\xa0break\u2003em \x85 next\x1c\x1f \u3000 \u2028 wide\u200b\x00",
    "it's they'LL 'd ''s 12,345.67 a.b,c...",
    "<|endoftext|>x <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "日本語のテキスト 🚚🚚 \U0010ffff",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! abababababab\r\n\r\n   end   ",
]
FRAGMENTS = st.sampled_from(
    [*"aAé .,'s1!\n\t\xa0\x85\u2003\u3000\u0301Σà", "  ", "the", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8")).map("".join),
    min_size=1,
    max_size=8,
)


def random_text(
    seed: int,
    num_words: int,
    vocab_size: int = 3000,
    letters: str = "abcdefghilmnoprstu",
) -> str:
    """Generate a text of random words. Texts with the same ``letters`` share a vocabulary."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size), letters) for _ in range(num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, a duplicate, an ID with two texts, and null and negative IDs."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(20, 250_000)),
        (-5, "below zero"),
    ]
    return [
        *rows,
        (21, "came twice"),
        (21, "came twice"),
        (22, "left"),
        (22, "right"),
        (None, "no id"),
        (None, None),
    ]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition DataFrame from (ID, text) rows, with a null column for each of ``CLASHING_NAMES``."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return docs.withColumns(
        {name: F.lit(None).cast("string") for name in CLASHING_NAMES}
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write all corpus tables from tuples of their leading columns and return the path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
        ),
        path,
    )


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def _word(number: int, letters: str) -> str:
    number = number * 7919 + len(letters) ** 2
    word = ""
    while number:
        number, digit = divmod(number, len(letters))
        word += letters[digit]
    return word
