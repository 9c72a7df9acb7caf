"""Detect documents that contain benchmark items, even when numbers, names or units have been changed.

Texts are converted to templates, and each document's token windows are hash-joined with the items' windows. Windows
aligned with the same item form a match. Placeholder substitutions must be consistent: values repeated in the item
must repeat in the document, and distinct names must stay distinct. All processing runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayline.llm.selection import document_key, filter_documents
from quayline.llm.templates import NAME, is_placeholder, with_template
from quayline.llm.texts import text_or_empty
from quayline.operators.ranking import first_per_group
from quayline.sources.workspace import materialize

# Cap the Bloom filter at 2 ** 22 64-bit words so it can be broadcast regardless of benchmark size.
_BLOOM_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchConfig:
    """Leak thresholds: matched windows must cover ``min_tokens`` of an item, or ``min_coverage`` of a shorter one.

    Items shorter than ``window`` must match in full, and those shorter than ``min_item_tokens`` are ignored as too
    generic. A window with fewer than ``min_fixed_words`` non-placeholder tokens must match verbatim. Windows that
    occur at least ``stock_uses`` times in the benchmark are boilerplate; this affects the query plan, not the results.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_item_tokens: int = 5
    min_fixed_words: int = 3
    stock_uses: int = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document ``identity`` and benchmark ``item_id`` whose ``text`` the document leaks.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, and ``reparameterised`` flags changed
    placeholder values. Items that differ only in placeholder values are deduplicated to the smallest ``item_id``.
    """
    valid_windows = _filter_valid_windows(
        join_windows(docs, benchmark, config, id_col, text_col)
    )
    reparameterised = F.bool_or("changed").alias("reparameterised")
    return _filter_by_coverage(
        valid_windows, ["identity", "item_id"], config, reparameterised
    )


def join_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Join document windows (at ``position``) to matching item windows (at ``start``) that could be part of a leak.

    Boilerplate such as "which of the following is" would cause a many-to-many join between all documents and items
    containing it, so it is only joined for document-item pairs that already share a non-boilerplate window.
    """
    item_windows = materialize(_build_item_windows(benchmark, config))
    texts = docs.select(
        document_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    doc_windows = _find_candidate_windows(texts, item_windows, config)
    boilerplate = materialize(_find_boilerplate_windows(item_windows, config))
    if boilerplate.isEmpty():
        return doc_windows.join(item_windows, ["hash", "key"])
    doc_windows = materialize(doc_windows)
    seed_matches = doc_windows.join(
        item_windows.join(boilerplate, ["question", "start"], "left_anti"),
        ["hash", "key"],
    )
    boilerplate_candidates = (
        seed_matches.select("identity", "item").distinct().join(boilerplate, "item")
    )
    return seed_matches.unionByName(
        doc_windows.join(boilerplate_candidates, ["identity", "hash", "key"])
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count (``n_items``) and best-match metrics.

    Null or empty text never matches on either side, and long text is not truncated. Coverage ties go to the smallest
    ``item_id``. Null IDs and duplicate rows are preserved, and each row is evaluated on its own text. An empty
    benchmark flags nothing, empty input gives an empty result, and other columns are ignored.
    """
    best_match = F.min(
        F.struct(
            -F.col("coverage"),
            "item_id",
            "matched_tokens",
            "coverage",
            "reparameterised",
        )
    )
    leaks = find_leaks(docs, benchmark, config, id_col, text_col)
    summary = materialize(
        leaks.groupBy("identity").agg(
            F.count("*").alias("n_items"), best_match.alias("best")
        )
    )
    return (
        docs.select(document_key(id_col, text_col))
        .join(summary, "identity", "left")
        .selectExpr(
            "identity.doc_id",
            "best IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.matched_tokens, 0) AS matched_tokens",
            "coalesce(best.coverage, 0) AS coverage",
            "coalesce(best.reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    leaks = find_leaks(docs, benchmark, config, id_col, text_col)
    return filter_documents(
        docs, leaks.select("identity", F.lit(False).alias("kept")), id_col, text_col
    )


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Build all windows per distinct question. A second ``reading`` leaves names unmasked to match re-cased copies."""
    variants = benchmark.select(
        "item_id",
        text_or_empty("text").alias("text"),
        F.explode(F.lit([True, False])).alias("reading"),
    ).withColumn("digest", F.sha2("text", 256))
    template = F.col("template")
    words = F.col("words")
    width = F.col("width")
    join_keys = F.transform(
        _starts(width),
        lambda start: _window_join_key(
            F.slice(template, start, width), F.slice(words, start, width), config
        ),
    )
    repeat_pattern = F.zip_with(
        template,
        words,
        lambda token, word: F.when(
            is_placeholder(token), F.array_position(words, word)
        ),
    )
    questions = (
        with_template(variants, F.col("reading"))
        .where(F.size(words) >= config.min_item_tokens)
        .withColumn("width", F.least(F.size(words), F.lit(config.window)))
        .withColumn("keys", join_keys)
        .withColumn(
            "question",
            F.unhex(
                F.sha2(
                    F.to_json(F.struct("keys", repeat_pattern.alias("repeats"))), 256
                )
            ),
        )
    )
    # Items that differ only in names share an ID in both variants, so a single copy counts as one leak.
    masked_hash = F.max(F.when(F.col("reading"), F.col("question"))).over(
        Window.partitionBy("digest")
    )
    canonical_item = F.min(F.struct("item_id")).over(Window.partitionBy("named"))
    questions = questions.withColumn("named", masked_hash).withColumn(
        "item_id", canonical_item["item_id"]
    )
    unique_questions = first_per_group(questions, ["question"], ["item_id", "words"])
    return unique_questions.withColumn("start", F.explode(_starts(width))).selectExpr(
        "item_id",
        "question",
        "size(words) AS item_tokens",
        "struct(item_id, size(words) AS item_tokens) AS item",
        "start",
        "width",
        "xxhash64(slice(template, start, width)) AS hash",
        "keys[start - 1] AS key",
        "slice(words, start, width) AS asked",
    )


def _find_boilerplate_windows(
    item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return boilerplate windows, excluding items whose boilerplate alone meets the leak threshold."""
    frequent_hashes = (
        item_windows.groupBy("hash").count().where(F.col("count") >= config.stock_uses)
    )
    boilerplate = item_windows.join(frequent_hashes, "hash", "left_semi")
    return boilerplate.join(
        _filter_by_coverage(boilerplate, ["item"], config), "item", "left_anti"
    )


def _filter_by_coverage(
    windows: DataFrame, group_cols: list[str], config: MatchConfig, *aggs: Column
) -> DataFrame:
    """Compute ``matched_tokens`` and ``coverage`` per group of windows and keep groups that meet the leak threshold."""
    return (
        windows.withColumn(
            "token", F.explode(F.expr("sequence(start, start + width - 1)"))
        )
        .groupBy(*group_cols, "item_tokens")
        .agg(F.size(F.collect_set("token")).alias("matched_tokens"), *aggs)
        .withColumn("coverage", F.col("matched_tokens") / F.col("item_tokens"))
        .where(
            (F.col("matched_tokens") >= config.min_tokens)
            | (F.col("coverage") >= config.min_coverage)
        )
        .drop("item_tokens")
    )


def _find_candidate_windows(
    texts: DataFrame, item_windows: DataFrame, config: MatchConfig
) -> DataFrame:
    """Prefilter document windows with a blocked Bloom filter of the item hashes, so only candidates are shuffled.

    As with items, a window containing names gets a second, case-insensitive ``reading`` with the names unmasked.
    """
    widths = item_windows.agg(F.collect_set("width")).first()[0]
    block = F.shiftrightunsigned("hash", 64 - _BLOOM_FILTER_BITS)
    mask = F.expr(
        "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63))"
    )
    bloom = item_windows.groupBy(block.alias("word")).agg(F.bit_or(mask).alias("bits"))
    unmasked_template = F.zip_with(
        "named",
        "words",
        lambda token, word: F.when(token == NAME, word).otherwise(token),
    )
    return (
        with_template(texts, F.lit(True))
        .withColumnRenamed("template", "named")
        .withColumn("reading", F.explode(F.lit([True, False])))
        .withColumn(
            "template",
            F.when(F.col("reading"), F.col("named")).otherwise(unmasked_template),
        )
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn("position", F.explode(_starts(F.col("width"))))
        .where(
            F.col("reading")
            | F.array_contains(F.slice("named", "position", "width"), NAME)
        )
        .withColumn("hash", F.expr("xxhash64(slice(template, position, width))"))
        .join(
            F.broadcast(bloom),
            (block == F.col("word")) & (mask.bitwiseAND(F.col("bits")) == mask),
            "left_semi",
        )
        .selectExpr(
            "identity",
            "position",
            "hash",
            "slice(template, position, width) AS template",
            "slice(words, position, width) AS found",
        )
        .withColumn("key", _window_join_key(F.col("template"), F.col("found"), config))
    )


def _starts(width: Column) -> Column:
    """Return the 1-based window start positions in ``template``, or null if it is shorter than ``width``."""
    last_start = F.size("template") - width + 1
    return F.when(last_start >= 1, F.sequence(F.lit(1), last_start))


def _window_join_key(template: Column, words: Column, config: MatchConfig) -> Column:
    """Build a window's join key. Placeholder-heavy windows use literal words to avoid matching any numeric table."""
    num_fixed_words = F.size(F.filter(template, lambda token: ~is_placeholder(token)))
    return F.concat_ws(
        " ",
        F.when(num_fixed_words >= config.min_fixed_words, template).otherwise(words),
    )


def _filter_valid_windows(hits: DataFrame) -> DataFrame:
    """Keep all windows of matches with consistent substitutions, and only the verbatim windows of other matches.

    A match contains each item window at most once, so the collected arrays are bounded by the item's length.
    """

    def is_unique(placeholders: Column, field: str) -> Column:
        return F.size(F.array_distinct(placeholders[field])) == F.size(placeholders)

    substitutions = F.filter(
        F.arrays_zip("template", "asked", "found"),
        lambda token: is_placeholder(token["template"]),
    )
    window = F.struct(
        "start", "width", (F.col("asked") != F.col("found")).alias("changed")
    )
    matches = hits.groupBy(
        "identity",
        "item_id",
        "question",
        "item_tokens",
        F.col("position") - F.col("start"),
    ).agg(
        F.collect_set(window).alias("windows"),
        F.array_distinct(F.flatten(F.collect_set(substitutions))).alias("slots"),
    )
    names = F.filter("slots", lambda placeholder: placeholder["template"] == NAME)
    flagged_matches = matches.withColumn(
        "consistent", is_unique(F.col("slots"), "asked") & is_unique(names, "found")
    )
    valid_windows = F.filter(
        "windows", lambda window: F.col("consistent") | ~window["changed"]
    )
    return flagged_matches.select(
        "identity", "item_id", "item_tokens", F.inline(valid_windows)
    )
