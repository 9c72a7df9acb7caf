import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quayline.llm.queries import balanced_shards
from quayline.llm.sharding import assign_shards, pack_bins, write_shards
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_rows, values


def relative_shard_loads(rows, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row.shard] += weight_fn(row)
    return np.array(list(totals.values())) / np.mean(list(totals.values()))


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == sorted(
        (s, n) for s in sizes for n in range(sizes[s])
    )


def test_pack_bins_picks_bin_with_best_matching_capacity():
    remaining_capacity = np.array([[5.0, 1.0, 4.0], [5.0, 4.0, 1.0], [0.5, 9.0, 9.0]])
    demands = np.array(
        [[1.0, 2.0, 0.1], [1.0, 0.1, 2.0], [0.5, 1.0, 1.0], [9.0, 0.0, 0.0]]
    )
    assert pack_bins(demands, remaining_capacity).tolist() == [1, 0, 2, 0]
    assert remaining_capacity[:, 0].tolist() == [-5, 4, 0]


def test_shards_are_balanced_and_colocate_duplicates(spark):
    rows = [
        (doc_id, random_text(doc_id % 5000, 1 + doc_id % 5000 % 60))
        for doc_id in range(6000)
    ]
    assigned = assign_shards(documents(spark, rows), 8, groups_per_lane=1500).collect()
    assert relative_shard_loads(assigned, lambda row: row.size) == pytest.approx(
        np.ones(8), abs=0.005
    )
    assert relative_shard_loads(assigned, lambda row: row.tokens) == pytest.approx(
        np.ones(8), abs=0.01
    )
    assert relative_shard_loads(assigned, lambda row: 1) == pytest.approx(
        np.ones(8), abs=0.04
    )
    shards_by_text = defaultdict(set)
    for row in assigned:
        shards_by_text[rows[row.doc_id][1]].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert_contiguous_slots(assigned)
    assert_same_rows(
        assign_shards(documents(spark, rows[::-1]), 8, groups_per_lane=1500).collect(),
        assigned,
    )


@pytest.mark.parametrize(
    "hot_text", [random_text(0, 20), None], ids=["many bytes", "many rows"]
)
def test_shard_bytes_stay_balanced_with_skewed_group(spark, hot_text):
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 31) if doc_id % 3 else hot_text)
        for doc_id in range(3000)
    ]
    assigned = assign_shards(documents(spark, rows), 16).collect()
    assert len(assigned) == 3000
    assert relative_shard_loads(assigned, lambda row: row.size) == pytest.approx(
        np.ones(16), abs=0.01
    )


def test_edge_case_rows_are_assigned_unique_slots_and_written(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    assignment = assign_shards(docs, 4)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in edge_case_rows()]
    expected = [
        (doc_id, len(raw) + 1, len(raw.split()), zlib.crc32(raw))
        for doc_id, raw in encoded
    ]
    assert_same_rows(
        assignment.select("doc_id", "size", "tokens", "text_crc32").collect(), expected
    )
    write_shards(docs, assignment, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_contiguous_slots(written)
    assert Counter((row.doc_id, row.text.encode()) for row in written) == Counter(
        encoded
    )
    assert assign_shards(docs.limit(0), 4).count() == 0


def test_sample_is_split_into_sixteen_balanced_shards(spark, sample_dir):
    assigned = balanced_shards(spark, sample_dir)
    assert set(values(assigned, "law", "grown_shard")) == {("bytes", None)}
    assert relative_shard_loads(
        assigned.collect(), lambda row: row.size
    ) == pytest.approx(np.ones(16), abs=0.005)
