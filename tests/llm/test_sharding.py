"""Test that k-d tree sharding produces balanced, axis-aligned partitions regardless of skew."""

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from roadwatch.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import frame


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_with_skewed_keys(spark, tmp_path):
    rng = random.Random(5)
    texts = (
        ["same text"] * 2000
        + ["é" * rng.randint(0, 60) for _ in range(1000)]
        + EDGE_CASE_TEXTS[:5]
    )
    sources = ["hot"] * 2000 + [
        rng.choice(["hot", "a", "b", None]) for _ in range(1005)
    ]
    docs = documents(spark, texts, sources=sources)
    sharded_df = assign_shards(docs, ["lang", "source", "n_chars"], n_shards=6)
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()

    assert sorted((row.doc_id, row.text) for row in rows) == list(enumerate(texts))
    assert all(row.size == len((row.text or "").encode()) + 8 for row in rows)
    shards = group_by_shard(rows)
    row_sizes = [row.size for row in rows]
    assert sorted(shards) == list(range(6))
    for shard_rows in shards.values():
        assert abs(sum(row.size for row in shard_rows) - sum(row_sizes) / 6) <= max(
            row_sizes
        )
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_equal_size_texts_are_balanced_with_duplicate_or_null_ids(spark):
    docs = documents(spark, [f"{n:03}" for n in range(600)], [None, 7] * 300)
    shards = group_by_shard(
        assign_shards(docs, ["source", "n_chars"], n_shards=4).collect()
    )
    assert [sorted(row.slot for row in shards[n]) for n in range(4)] == [
        list(range(150))
    ] * 4


def test_splits_grid_into_quadrants_to_meet_target_size(spark):
    points = [(10 * x + y, "ab", x, 1000.0 * y) for x in range(10) for y in range(10)]
    docs = frame(spark, points, "doc_id BIGINT, text STRING, x INT, y DOUBLE")
    rows = assign_shards(docs.repartition(3), ["x", "y"], target_bytes=250).collect()
    quadrant_counts = Counter((row.shard, row.x >= 5, row.y >= 5000) for row in rows)
    assert quadrant_counts == {
        (2 * x + y, x, y): 25 for x in (False, True) for y in (False, True)
    }


def test_slots_follow_order_column_across_parts(spark):
    sort_keys = [None if n % 10 == 0 else (n * 37 % 100 - 50) // 2 for n in range(200)]
    docs = frame(spark, list(enumerate(sort_keys)), "doc_id BIGINT, turn INT")
    docs = docs.withColumn("text", F.lit("ab"))
    rows = assign_shards(
        docs, ["doc_id"], n_shards=2, part_bytes=100, order="turn"
    ).collect()
    for shard_rows in group_by_shard(rows).values():
        shard_rows.sort(key=lambda row: row.slot)
        non_null_keys = [row.turn for row in shard_rows if row.turn is not None]
        assert [row.slot for row in shard_rows] == list(range(100))
        assert non_null_keys == sorted(non_null_keys)
        assert max(Counter(row.part for row in shard_rows).values()) <= 12


def test_null_and_non_finite_values_sort_first_or_last(spark):
    values = [None, math.nan, -math.inf, 1.0, 5.0, 6.0, 7.0, math.inf]
    docs = frame(spark, list(enumerate(values)), "doc_id BIGINT, x DOUBLE")
    rows = assign_shards(
        docs.withColumn("text", F.lit("")), ["x"], n_shards=2
    ).collect()
    assert all(row.shard == row.doc_id // 4 for row in rows)
