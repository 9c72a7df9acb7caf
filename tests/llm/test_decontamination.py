import re

import pytest
from pyspark.sql import functions as F

from quayline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contamination,
    join_windows,
)
from quayline.llm.queries import benchmark_contamination
from quayline.llm.templates import with_template
from tests.llm.support import (
    documents,
    edge_case_rows,
    random_text,
    read_rows,
    uses_python_udf,
)
from tests.support import assert_same_rows, by_key, make_df, values

# The benchmark questions are synthetic test data.
QUESTION_TEMPLATE = "{} has {} {} of flour and sells {} {} to {} at the market. How many {} does {} have left after meeting {}?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ada", "12", "kg", "5", "kg", "Bo", "kg", "Ada", "Bo"
)
LONG_BENCHMARK_ITEM = random_text(7, 60)
CHINESE_TEMPLATE = "仓库里有{}箱苹果，上午运走了{}箱，请问现在还剩下多少箱苹果？"
NUMERIC_TEXT = "1 2 3 4 5 6 7 8 9 10 11 12 13 14"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (2, LONG_BENCHMARK_ITEM),
    (3, "which crane lifts the heaviest box"),
    (4, "yes or no"),
    (5, NUMERIC_TEXT),
    (6, None),
    (7, ""),
    (8, BENCHMARK_ITEM),
    (9, QUESTION_TEMPLATE.format("Cy", "3", "g", "1", "g", "Di", "g", "Cy", "Di")),
    (10, CHINESE_TEMPLATE.format(40, 15)),
]
# Case name -> (text, expected), where expected is (item_id, reparameterised), or None if not contaminated.
CASES = {
    "verbatim": (f"Some words first. {BENCHMARK_ITEM} And some after.", (1, False)),
    "respaced": (re.sub(r"\W+", " |\n", BENCHMARK_ITEM), (1, False)),
    "lower case": (BENCHMARK_ITEM.lower(), (1, False)),
    "capitals": (BENCHMARK_ITEM.upper(), (1, False)),
    "title case": (BENCHMARK_ITEM.title(), (1, False)),
    "title case, no names": (LONG_BENCHMARK_ITEM.title(), (2, False)),
    "title case, a phrase": (
        " ".join(LONG_BENCHMARK_ITEM.title().split()[20:32]),
        None,
    ),
    "title case, clean": (random_text(9, 300).title(), None),
    "one more capital": (
        "tell me Which crane lifts the heaviest box today",
        (3, False),
    ),
    "other slots": (
        QUESTION_TEMPLATE.format(
            "Éva", "1,200.5", "tons", "nine", "tons", "Li", "tons", "Éva", "Li"
        ),
        (1, True),
    ),
    "a name changes halfway": (
        QUESTION_TEMPLATE.format("Eva", "7", "kg", "2", "kg", "Li", "kg", "Max", "Li"),
        None,
    ),
    "two people become one": (
        QUESTION_TEMPLATE.format(
            "Eva", "7", "kg", "2", "kg", "Eva", "kg", "Eva", "Eva"
        ),
        None,
    ),
    "units disagree": (
        QUESTION_TEMPLATE.format(
            "Eva", "7", "miles", "2", "hours", "Li", "cups", "Eva", "Li"
        ),
        None,
    ),
    "an excerpt": (" ".join(LONG_BENCHMARK_ITEM.split()[20:33]), (2, False)),
    "a phrase": (" ".join(LONG_BENCHMARK_ITEM.split()[20:32]), None),
    "words put in": (
        " ".join(
            f"{w} extra" if n % 10 == 9 else w
            for n, w in enumerate(LONG_BENCHMARK_ITEM.split())
        ),
        (2, False),
    ),
    "a short item": ("tell me which crane lifts the heaviest box today", (3, False)),
    "too short an item": ("the answer is yes or no as you like it", None),
    "the same figures": (NUMERIC_TEXT, (5, False)),
    "other figures": (" ".join(map(str, range(20, 60))), None),
    "at the end of a long text": (
        f"{random_text(8, 200_000)} {BENCHMARK_ITEM}",
        (1, False),
    ),
    "without spaces": (
        f"老师说{CHINESE_TEMPLATE.format(40, 15)[:-1]}大家想一想",
        (10, False),
    ),
    "without spaces, other slots": (
        f"老师说{CHINESE_TEMPLATE.format(72, 8)}",
        (10, True),
    ),
    "without spaces, a phrase": ("他问现在还剩下多少箱香蕉", None),
    "clean": (random_text(9, 300), None),
}


@pytest.fixture(scope="module")
def items(spark):
    return make_df(spark, "item_id long, text string", BENCHMARK_ITEMS).withColumn(
        "words", F.lit(1)
    )


@pytest.fixture(scope="module")
def flagged(spark, items):
    docs = make_df(
        spark,
        "name string, body string",
        [(name, text) for name, (text, _) in CASES.items()],
    )
    return by_key(
        flag_contamination(docs, items, id_col="name", text_col="body"), "doc_id"
    )


def test_template_replaces_slots_with_typed_placeholders(spark):
    df = make_df(spark, "text string", [("Zoë paid $3.50 for TWO kg, a 10% rise",)])
    template = "<name> paid <unit> <number> for <number> <unit> a <number> <unit> rise"
    assert with_template(df, F.lit(True)).first().template == template.split()


def test_han_characters_are_separate_tokens(spark):
    df = make_df(spark, "text string", [("倉庫にはbox3個𠀋 склад",)])
    assert (
        with_template(df, F.lit(True)).first().template
        == "倉 庫 にはbox <number> 個 𠀋 склад".split()
    )


@pytest.mark.parametrize("name", CASES)
def test_flags_contamination_without_false_positives(flagged, name):
    row = flagged[name]
    assert ((row.item_id, row.reparameterised) if row.contaminated else None) == CASES[
        name
    ][1]


def test_coverage_is_fraction_of_item_tokens_matched(flagged):
    assert (flagged["verbatim"].coverage, flagged["verbatim"].n_items) == (1.0, 1)
    assert (flagged["an excerpt"].matched_tokens, flagged["an excerpt"].coverage) == (
        13,
        13 / 60,
    )


def test_items_differing_only_in_names_count_once_regardless_of_casing(spark):
    renamed = BENCHMARK_ITEM.replace("Ada", "Cy")
    benchmark = make_df(
        spark, "item_id long, text string", [(1, BENCHMARK_ITEM), (2, renamed)]
    )
    docs = documents(spark, enumerate([renamed, renamed.title(), renamed.lower()]))
    assert (
        values(flag_contamination(docs, benchmark), "item_id", "n_items", "coverage")
        == [(1, 1, 1.0)] * 3
    )


def test_edge_case_rows_are_flagged_independently_of_doc_id(spark, items):
    docs = documents(
        spark,
        [
            *edge_case_rows(),
            (22, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (30, BENCHMARK_ITEM),
            (30, BENCHMARK_ITEM),
        ],
    )
    flagged_df = flag_contamination(docs, items)
    assert values(flagged_df, "doc_id") == values(docs, "doc_id")
    assert values(flagged_df.where("contaminated"), "doc_id") == [None, 22, 30, 30]
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id", "text") == values(
        documents(spark, edge_case_rows()), "doc_id", "text"
    )


def test_empty_inputs_flag_no_contamination(spark, items):
    docs = documents(spark, [(1, BENCHMARK_ITEM)])
    assert values(flag_contamination(docs, items.limit(0)), "contaminated") == [False]
    assert flag_contamination(docs.limit(0), items).count() == 0


def test_common_phrase_causes_no_join_fanout_or_missed_leaks(spark):
    common_prefix = random_text(1, 10)
    preamble = random_text(2, 15)
    questions = [
        (i or None, f"{common_prefix} {random_text(100 + i, 12)}") for i in range(40)
    ]
    preamble_items = [
        (i, f"{preamble} {random_text(100 + i, 12)}") for i in range(50, 60)
    ]
    benchmark = make_df(spark, "item_id long, text string", questions + preamble_items)
    clean_rows = [
        (i, f"{common_prefix} anyway {random_text(i, 20)}") for i in range(1000, 1050)
    ]
    words = questions[7][1].split()
    cases = [
        (1, questions[0][1]),
        (2, " ".join(words[:13])),
        (3, " ".join(words[:12])),
        (None, preamble),
    ]
    docs = documents(spark, clean_rows + cases)

    assert join_windows(docs, benchmark).where("identity.doc_id >= 1000").isEmpty()
    expected = [
        (1, None, 22),
        (2, 7, 13),
        *((None, item_id, 15) for item_id, _ in preamble_items),
    ]
    for config in (MatchConfig(), MatchConfig(stock_uses=1000)):
        leaks = find_leaks(docs, benchmark, config).select(
            "identity.doc_id", "item_id", "matched_tokens"
        )
        assert_same_rows(leaks.collect(), expected)


def test_find_leaks_uses_no_python_udf(spark, items):
    assert not uses_python_udf(
        find_leaks(documents(spark, [(1, BENCHMARK_ITEM)]), items)
    )


def test_flags_sample_docs_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    passages = [
        normalize(text) for (text,) in read_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    expected = sorted(
        doc_id
        for doc_id, text in texts.items()
        if any(passage in text for passage in passages)
    )
    assert (
        expected
        and values(
            benchmark_contamination(spark, sample_dir).where("contaminated"), "doc_id"
        )
        == expected
    )
