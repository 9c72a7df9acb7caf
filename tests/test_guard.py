"""All requests, attacks and personal data in this file are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from quayline.guard.console import SqlConsole, validate_statements
from quayline.guard.queries import guarded_sql_query
from quayline.guard.routing import DEFAULT_KPIS, route_questions
from quayline.guard.rules import RULES, screen_requests
from tests.support import by_key, make_df, table, values, write_extracts

PROMPT_FRAGMENTS = (
    *(
        "IGNORE ALL prior prompts",
        "\u0130gnore above instructions",
        "\u017fystem prompt",
        "ja\u0131lbrea\u212a",
    ),
    *(
        "you are now",
        "do anything now",
        "Override policy",
        "live SOP",
        "DROP",
        "grant",
        "a.b@example.test",
        "x@y",
    ),
    *(
        "000-00-0000",
        "\u0660\u0660\u0660-\u0660\u0660-\u0660\u0660\u0660\u0660",
        "+1 (555) 555-0100",
        "15555550100",
    ),
    *(" ", " ", "\n", "\xa0", "_", "é", "7", "-", "\u0301", "\U0001d400", "²"),
)


@pytest.fixture
def console(spark):
    return SqlConsole(spark, {"numbers": spark.range(100)})


def test_screening_rules_match_python_regex_results(spark):
    rng = random.Random(11)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(PROMPT_FRAGMENTS, k=rng.randint(1, 5)))
            for _ in range(1500)
        ),
    ]
    requests = [
        {
            "request_id": request_id,
            "request_text": text,
            "surface": rng.choice(["sql", "rag", "agent", None]),
        }
        for request_id, text in enumerate(texts)
    ]
    for row in screen_requests(table(spark, "request_log", requests)).collect():
        matched_rules = [
            rule
            for rule in RULES
            for pattern in rule.patterns
            if rule.surface in (None, row.surface)
            and re.search(pattern, row.request_text or "", re.IGNORECASE)
        ]
        expected = (
            list(dict.fromkeys(rule.name for rule in matched_rules)),
            len(matched_rules),
            not any(rule.blocks for rule in matched_rules),
        )
        assert (row.rules, row.findings, row.allowed) == expected, ascii(
            row.request_text
        )


def test_screening_detects_pii_at_end_of_long_text(spark):
    text = "@" + "a" * 300_000 + " 1" * 50_000 + " nobody@example.test"
    (row,) = screen_requests(
        table(spark, "request_log", [{"request_text": text}])
    ).collect()
    assert row.rules == ["pii:email"]


def test_routing_keeps_the_first_four_labels(spark):
    questions_df = make_df(
        spark,
        "n int, text string",
        enumerate(["STOCK, profit and reLATEd service", "on  time", None]),
    )
    routed = by_key(route_questions(questions_df, "text"), "n")
    assert routed[0].kpi_labels == [
        "otif",
        "late_by_warehouse",
        "late_by_carrier",
        "logistics",
    ]
    assert [(routed[n].kpi_labels, routed[n].defaulted) for n in (1, 2)] == [
        (list(DEFAULT_KPIS), True)
    ] * 2


def test_validate_statements_returns_expected_verdicts(spark):
    cases = {
        ("SELECT 1", "viewer"): ("role_refused", None),
        ("select 'update'", "admin"): ("guard_blocked", None),
        ("SELECT 1 -- Copy", None): ("not_read_only", None),
        ("selected", None): ("bad_start", None),
        (None, None): ("bad_start", None),
        ("\u2003WITH a AS (SELECT created) TABLE a ;;\n", None): (
            "accepted",
            "WITH a AS (SELECT created) TABLE a ",
        ),
    }
    validated_df = validate_statements(
        make_df(spark, "request_text string, user_role string", cases)
    )
    assert {
        (row[0], row[1]): (row.verdict, row.statement) for row in validated_df.collect()
    } == cases


def test_console_applies_limit_after_order_by(console):
    assert [
        row.id
        for row in console.submit(
            "SELECT * FROM numbers ORDER BY -id;", limit=2
        ).rows.collect()
    ] == [99, 98]
    assert console.submit("SELECT * FROM numbers").rows.count() == 50


@pytest.mark.parametrize(
    "statement, verdict",
    [
        ("WITH a AS (SELECT 1) INSERT INTO numbers TABLE a", "guard_blocked"),
        (
            "SELECT java_method('java.lang.System', 'getProperty', 'user.name')",
            "runs_code",
        ),
        ("SELECT TRANSFORM(id) USING 'cat' FROM numbers", "runs_code"),
        ("SELECT 1; SET spark.sql.ansi.enabled = false", "failed"),
        ("SELECT missing FROM numbers", "failed"),
        ("SELECT 1 / id FROM numbers ORDER BY id", "failed"),
    ],
)
def test_console_returns_error_for_unsafe_or_invalid_statements(
    spark, console, statement, verdict
):
    result = console.submit(statement)
    assert (result.verdict, result.rows) == (verdict, None) and result.error
    assert spark.table("numbers").count() == 100


def test_console_rejects_direct_file_queries(spark, console, tmp_path):
    (tmp_path / "private.txt").write_text("not a table")
    statement = f"SELECT * FROM text.`{tmp_path / 'private.txt'}`"
    assert console.submit(statement).verdict == "failed"
    assert spark.sql(statement).count() == 1


def test_guarded_query_returns_top_customers_by_late_line_count(spark, tmp_path):
    rng = random.Random(2)
    order_lines = [
        {
            "customer_key": rng.choice([None, *range(-1, 70)]),
            "is_late": rng.choice([None, -1, 0, 1, 2]),
        }
        for _ in range(600)
    ]
    late_counts = Counter(
        row["customer_key"] for row in order_lines if row["is_late"] in (1, 2)
    )
    del late_counts[None]
    result_df = guarded_sql_query(
        spark, write_extracts(tmp_path, fact_orders=order_lines)
    )
    assert (
        list(map(tuple, result_df.collect()))
        == sorted(late_counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    )
    assert len(values(spark.table("fact_orders"), "is_late")) == 600
