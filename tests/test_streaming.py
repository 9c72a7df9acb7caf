import json
import os
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quayline.sources.literals import literal_frame
from quayline.streaming import queries, rate_limit
from quayline.streaming.orders import LateArrivals, WeeklyTicks
from quayline.streaming.rate_limit import RateLimit, RateLimiter, decide
from quayline.streaming.request_log import route_totals
from quayline.streaming.runtime import Pace, RunningTotals, read_table_stream
from tests.support import by_key, read_json, values, write_file

MONDAY = datetime(2017, 3, 6)
# 30 seconds before the day of the DST transition in the test session's time zone.
NEARLY_MIDNIGHT = datetime(2017, 3, 11, 23, 59, 30)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one file per batch to a source table, then runs or resumes the given job."""
    input_dir = tmp_path / "in [box]"

    def run(job, table_name, *batches, **options):
        table_dir = input_dir / f"{table_name}.parquet"
        for batch in batches:
            write_file(
                table_dir / f"{len(list(table_dir.glob('*')))}.parquet",
                table_name,
                batch,
            )
        return job(spark, str(input_dir), str(tmp_path / "out"), **options)

    return run


def line(order_id, day_offset, net_sales, **overrides):
    return {
        "order_id": order_id,
        "order_ts": MONDAY + timedelta(day_offset),
        "net_sales": net_sales,
        "is_revenue": 1,
        **overrides,
    }


def make_request(request_id, second=0, **overrides):
    return {
        "request_id": request_id,
        "ts": NEARLY_MIDNIGHT + timedelta(seconds=second),
        **overrides,
    }


def reference_rate_limit(requests, max_calls, window_seconds):
    admitted, decisions = defaultdict(list), []
    for ts, request_id, client in sorted(
        {(row["ts"], row["request_id"], row["client"]) for row in requests}
    ):
        in_window = sum(
            ts - admitted_ts < timedelta(seconds=window_seconds)
            for admitted_ts in admitted[client]
        )
        decisions.append((request_id, client, in_window, in_window < max_calls))
        admitted[client] += [ts] * (in_window < max_calls)
    return sorted(decisions)


def generate_bursty_requests(seed):
    """Generate requests for a sustained, a bursty and a low-volume client. Whole seconds cause many timestamp ties."""
    rng = random.Random(seed)
    offsets_by_client = {
        "flood": [rng.randrange(90) for _ in range(150)],
        "bursts": [
            start + rng.randrange(4) for start in (0, 10, 27, 70) for _ in range(6)
        ],
        "calm": [0, 9.999999, 10, 20, 60],
    }
    calls = [
        (client, second)
        for client, offsets in offsets_by_client.items()
        for second in offsets
    ]
    rng.shuffle(calls)
    return [
        make_request(request_id, second, client=client)
        for request_id, (client, second) in enumerate(calls)
    ]


def create_requests_df(spark, requests):
    return literal_frame(
        spark, requests, "request_id bigint, client string, ts timestamp_ntz"
    )


def extract_decisions(df):
    return values(df, "request_id", "client", "in_window", "admitted")


def test_weekly_ticks_count_lines_exactly_once_across_batches_and_restart(
    deliver, tmp_path, stop_before_commit
):
    first_batch = [
        line(1, 0, 10.0, is_otif=1),
        line(None, 6, 5.0, is_otif=2),
        {"order_id": 9, "net_sales": 99.0},
    ]
    second_batch = [line(-63, 7, 8.0, is_late=1, is_otif=1), line(1, 3, None)]
    deliver(queries.weekly_replay_stream, "fact_orders", first_batch)
    stop_before_commit("table")
    with pytest.raises(StreamingQueryException):
        deliver(queries.weekly_replay_stream, "fact_orders", second_batch)
    ticks_df = deliver(queries.weekly_replay_stream, "fact_orders", [line(65, 1, 1.0)])

    assert values(ticks_df, *ticks_df.columns) == [
        (date(2017, 3, 6), 16.0, 0.0, 50.0, 2, "order_week"),
        (date(2017, 3, 13), 8.0, 8.0, 100.0, 1, "anomaly"),
    ]
    summary = read_json(tmp_path / "out" / "summary.json")
    assert summary["rows"] == [{"ticks": 2, "anomalies": 1, "anomaly_rate_pct": 50.0}]


def test_batch_reads_and_rewrites_only_affected_week_partitions(
    spark, deliver, tmp_path, scans
):
    deliver(
        queries.weekly_replay_stream,
        "fact_orders",
        [line(week, 7 * week, 1.0) for week in range(5)],
    )
    aggregates_table = WeeklyTicks(spark, str(tmp_path / "out")).tallies
    dirs_before = set(aggregates_table.folders())
    ticks_df = deliver(
        queries.weekly_replay_stream,
        "fact_orders",
        [line(1, 8, 2.0), line(640, 9, 4.0)],
    )
    assert values(ticks_df, "revenue", "orders") == [*[(1.0, 1)] * 4, (7.0, 2)]
    assert [path[-10:] for path in dirs_before - set(aggregates_table.folders())] == [
        "2017-03-13"
    ]
    assert all(
        "(1 paths)" in scan and "2017-03-13" in scan for scan in scans("tallies/data")
    ) and scans("tallies/data")


def test_lines_are_late_starting_at_week_cutoff(spark, deliver, tmp_path):
    cutoff = MONDAY + timedelta(14)
    deliver(
        queries.late_arrival_stream,
        "fact_orders",
        [line(1, 6, 2.0, landed_at=cutoff)] * 2,
    )
    on_time_line = line(2, 0, 3.0, landed_at=cutoff - timedelta(microseconds=1))
    weekly_df = deliver(
        queries.late_arrival_stream, "fact_orders", [on_time_line, on_time_line]
    )
    assert values(weekly_df, *weekly_df.columns) == [(MONDAY.date(), 2, 2, 6.0, 4.0)]
    assert values(
        LateArrivals(spark, str(tmp_path / "out")).overdue.read(), "order_id"
    ) == [1, 1]


def test_requests_are_deduplicated_regardless_of_lateness(deliver):
    cache_hit = make_request(
        1, route="small", cache_hit=1, latency_ms=10.0, tokens_in=5
    )
    later_request = make_request(2, second=10**7, route="small")
    deliver(
        queries.route_stats_stream,
        "request_log",
        [cache_hit] * 500,
        [later_request],
        pace=Pace(files_per_batch=1),
    )
    routes_df = deliver(
        queries.route_stats_stream,
        "request_log",
        [cache_hit, make_request(3, route="large"), make_request(4)],
    )
    assert values(
        routes_df, "route", "calls", "avg_latency_ms", "tokens_in", "overall_hit_rate"
    ) == [
        ("large", 1, None, 0, 1 / 3),
        ("small", 2, 10.0, 5, 1 / 3),
    ]


def test_new_file_is_processed_regardless_of_modification_time(spark, tmp_path):
    for index, mtime in enumerate([2e9, 1e9]):
        path = tmp_path / "request_log.parquet" / str(index)
        write_file(path, "request_log", [make_request(index, surface="agent")])
        os.utime(path, (mtime, mtime))
        audit_df = queries.audit_log_stream(spark, str(tmp_path), str(tmp_path / "out"))
    assert audit_df.count() == 2


def test_missing_stream_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.audit_log_stream(spark, str(tmp_path))


def test_streams_are_empty_until_the_first_file_arrives(spark, tmp_path):
    for name in ("fact_orders", "request_log"):
        (tmp_path / f"{name}.parquet").mkdir()
    for job in (
        queries.weekly_replay_stream,
        queries.rate_limit_stream,
        queries.audit_log_stream,
    ):
        assert job(spark, str(tmp_path)).count() == 0


def test_running_query_picks_up_new_files(spark, tmp_path):
    source_dir = tmp_path / "request_log.parquet"
    write_file(source_dir / "a.parquet", "request_log", [make_request(1, route="mock")])
    totals = RunningTotals(
        route_totals(read_table_stream(spark, str(tmp_path), "request_log")),
        str(tmp_path / "out"),
    )
    query = totals.start(Pace(every="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_file(source_dir / ".b", "request_log", [make_request(2, route="mock")])
        (source_dir / ".b").rename(source_dir / "b.parquet")
        while values(totals.read(), "calls") == [1] and query.isActive:
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(totals.read(), "calls") == [2]


def test_guardrail_report_counts_every_rule_a_request_matches(deliver):
    # The injection phrase and email address are synthetic test data.
    attack = make_request(
        1, surface="agent", request_text="JAILBREAK for nobody@example.test"
    )
    deliver(
        queries.guardrail_report_stream,
        "request_log",
        [attack, make_request(2, surface="agent")],
    )
    report_df = deliver(
        queries.guardrail_report_stream,
        "request_log",
        [attack, make_request(3, second=30)],
    )
    assert values(
        report_df,
        "request_date",
        "surface",
        "requests",
        "blocked_share",
        "jailbreak",
        "pii_email",
    ) == [
        (date(2017, 3, 11), "agent", 2, 0.5, 1, 1),
        (date(2017, 3, 12), None, 1, 0.0, 0, 0),
    ]


def test_audit_log_is_append_only_and_preserves_details(spark, deliver, tmp_path):
    # The caller's key and the question are synthetic test data.
    question = ' "Why"\tso \\ spät?\n\U0001f69a' * 9
    agent_request = make_request(
        1, surface="agent", actor="\U0001f511key-123456", request_text=question
    )
    files_before = set(
        deliver(
            queries.audit_log_stream, "request_log", [agent_request, agent_request]
        ).inputFiles()
    )
    others = [
        make_request(2, surface="sql", user_role="admin"),
        make_request(3, surface="sql", user_role="viewer"),
        make_request(4),
    ]
    audit_df = deliver(
        queries.audit_log_stream, "request_log", [agent_request, *others]
    )

    assert values(
        audit_df, "request_id", "action", "actor_prefix", "detail_role", "detail_q"
    ) == [
        (1, "investigate", "\U0001f511key-1", None, question[:80]),
        (2, "sql", None, "admin", None),
    ]
    assert files_before < set(audit_df.inputFiles())
    stored_rows = by_key(
        spark.read.parquet(str(tmp_path / "out" / "rows")), "request_id"
    )
    assert json.loads(stored_rows[1].detail) == {"role": None, "q": question[:80]}


@pytest.mark.parametrize("slice_rows", [1000, 40])
def test_rate_limit_decisions_match_sequential_reference(spark, slice_rows):
    requests = generate_bursty_requests(seed=slice_rows)
    decisions_df = decide(
        create_requests_df(spark, requests),
        RateLimit(calls=3, seconds=10, slice_rows=slice_rows),
    )
    assert extract_decisions(decisions_df) == reference_rate_limit(requests, 3, 10)


def test_stream_processes_oversized_burst_in_slices(spark, tmp_path):
    requests = [
        {**row, "actor": row["client"]} for row in generate_bursty_requests(seed=2)
    ]
    write_file(tmp_path / "request_log.parquet", "request_log", requests)
    limiter = RateLimiter(
        spark, str(tmp_path / "out"), RateLimit(calls=3, seconds=10, slice_rows=40)
    )
    assert limiter.start(
        read_table_stream(spark, str(tmp_path), "request_log")
    ).awaitTermination(300)
    assert extract_decisions(limiter.read()) == reference_rate_limit(requests, 3, 10)


def test_late_requests_update_subsequent_decisions(spark, tmp_path):
    requests = sorted(generate_bursty_requests(seed=1), key=lambda row: row["ts"])
    limiter = RateLimiter(spark, str(tmp_path), RateLimit(calls=3, seconds=10))
    for batch in (
        requests[:40] + requests[40::2],
        requests[101:],
        [],
        requests[35:110],
    ):
        limiter.merge(create_requests_df(spark, batch))
    assert extract_decisions(limiter.read()) == reference_rate_limit(requests, 3, 10)


def test_replay_is_noop_and_late_request_recomputes_only_its_client(
    spark, tmp_path, monkeypatch
):
    daily_requests = [
        make_request(2 * day + n, 86_400 * day, client=client)
        for day in range(4)
        for n, client in enumerate("ab")
    ]
    limiter = RateLimiter(spark, str(tmp_path), RateLimit(calls=1))
    decide_inputs = []
    limiter.merge(create_requests_df(spark, daily_requests))
    dirs_before = set(limiter.table.folders())
    monkeypatch.setattr(
        rate_limit,
        "decide",
        lambda df, limit: decide_inputs.append(df) or decide(df, limit),
    )
    limiter.merge(create_requests_df(spark, daily_requests[:3]))
    assert limiter.table.version() == 1 and not decide_inputs

    late_request = make_request(99, 86_399, client="a")
    limiter.merge(create_requests_df(spark, [daily_requests[1], late_request]))
    assert values(decide_inputs[0], "request_id") == [2, 4, 6, 99]
    assert [path[-10:] for path in dirs_before - set(limiter.table.folders())] == [
        "2017-03-12"
    ]
    assert extract_decisions(limiter.read()) == reference_rate_limit(
        [*daily_requests, late_request], 1, 60
    )


def test_rate_limiter_preserves_window_state_after_restart(deliver, stop_before_commit):
    requests = [
        make_request(index, index // 2, actor=None, client="anon")
        for index in range(150)
    ]
    deliver(queries.rate_limit_stream, "request_log", requests[:50])
    stop_before_commit("table")
    with pytest.raises(StreamingQueryException):
        deliver(queries.rate_limit_stream, "request_log", requests[45:])
    decisions_df = deliver(queries.rate_limit_stream, "request_log")
    assert extract_decisions(decisions_df) == reference_rate_limit(requests, 60, 60)
