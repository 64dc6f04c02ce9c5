"""Test the Pfair schedule against a reference simulation and check its fairness bound."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from roadwatch.llm.mixing import compute_capped_weights, mix_sources, build_pfair_cycle
from tests.llm.support import documents
from tests.support import get_physical_plan


def simulate_schedule(quotas):
    shares = {
        task: Fraction(quota, sum(quotas)) for task, quota in enumerate(quotas) if quota
    }
    slot_counts = Counter()
    for slot in range(sum(quotas)):
        released = [
            task for task, share in shares.items() if slot_counts[task] // share <= slot
        ]
        task = min(
            released, key=lambda task: math.ceil((slot_counts[task] + 1) / shares[task])
        )
        yield task, slot_counts[task], slot
        slot_counts[task] += 1


def make_corpus(spark, **source_counts):
    sources = [
        None if name == "none" else name
        for name, n in source_counts.items()
        for _ in range(n)
    ]
    return documents(spark, ["text"] * len(sources), sources=sources)


@pytest.mark.parametrize("quotas", [[1], [0, 0], [20, *[1] * 20], [7, 0, 3, 11, 7, 29]])
def test_cycle_is_earliest_deadline_first(spark, quotas):
    cycle = sorted(
        build_pfair_cycle(spark, quotas).collect(), key=lambda row: row.offset
    )
    assert list(map(tuple, cycle)) == list(simulate_schedule(quotas))


def test_every_source_stays_within_one_block_of_its_share(spark):
    docs = make_corpus(spark, web=900, books=200, code=62, forum=40, none=40, spam=30)
    weights = {"web": 9, "books": 4, "code": 2, None: 1, "spam": 0, "absent": 5}
    mixed_df = mix_sources(docs, weights, block_size=4)
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(1272))
    assert {(row.slot, row.in_mix) for row in rows if row.source == "spam"} == {
        (None, False)
    }

    mix_rows = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert len({row.position for row in mix_rows}) == len(mix_rows)
    assert all(row.release <= row.slot < row.deadline for row in mix_rows)
    assert sum(row.source == "code" for row in mix_rows) == 62
    source_by_slot = {
        row.slot: row.source if row.source in weights else None for row in mix_rows
    }
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    slot_counts = Counter()
    for slot, source in source_by_slot.items():
        slot_counts[source] += 1
        for name in ("web", "books", "code", None):
            assert abs(slot_counts[name] - Fraction(weights[name], 16) * (slot + 1)) < 1

    repartitioned_rows = mix_sources(
        docs.repartition(5), weights, block_size=4
    ).collect()
    assert Counter(repartitioned_rows) == Counter(rows)


def test_weights_cap_large_sources_and_pool_the_rest(spark):
    docs = make_corpus(spark, web=600, books=100, code=60, forum=30, none=10)
    # The cap is an equal share across all five sources, regardless of how many are pooled.
    assert compute_capped_weights(docs, max_sources=3) == {
        "web": 160,
        "books": 100,
        "code": 60,
        None: 40,
    }


def test_rare_sources_are_pooled_and_included_in_mix(spark):
    docs = make_corpus(spark, web=600, books=200, code=97, forum=2, none=1)
    weights = compute_capped_weights(docs, precision=60)
    assert weights == {"web": 24, "books": 24, None: 14}
    mixed_df = mix_sources(docs, weights, block_size=1).filter("in_mix")
    source_counts = Counter(row.source for row in mixed_df.collect())
    assert (source_counts["code"], source_counts["forum"], source_counts[None]) == (
        97,
        2,
        1,
    )


def test_balanced_corpus_with_many_sources_keeps_all_rows(spark):
    docs = make_corpus(spark, **{f"site{n}": 8 for n in range(400)})
    assert (
        mix_sources(docs, compute_capped_weights(docs)).filter("in_mix").count() == 3200
    )


def test_pooled_sources_are_individually_capped_and_evenly_interleaved(spark):
    source_counts = {"web": 600, "books": 500, "code": 40, "none": 16} | {
        f"site{n}": 4 for n in range(12)
    }
    docs = make_corpus(spark, **source_counts)
    mixed_df = mix_sources(
        docs, compute_capped_weights(docs, max_sources=1), block_size=1
    )
    assert "Python" not in get_physical_plan(mixed_df)
    rows = mixed_df.orderBy("position").collect()
    assert len({row.position for row in rows}) == len(rows) == 1204
    pooled_sources = [
        row.source or "none" for row in rows if row.in_mix and row.source != "web"
    ]
    capped_counts = {
        name: min(n, 76) for name, n in source_counts.items() if name != "web"
    }
    assert Counter(pooled_sources) == capped_counts
    running_counts = Counter()
    for source in pooled_sources:
        release_time = Fraction(running_counts[source], capped_counts[source])
        assert all(
            release_time < Fraction(running_counts[name] + 1, n)
            for name, n in capped_counts.items()
        )
        running_counts[source] += 1


def test_weight_rounding_does_not_drop_documents(spark):
    docs = make_corpus(spark, web=60_000, books=30_000, code=9_971, forum=29)
    mixed_df = mix_sources(docs, compute_capped_weights(docs)).orderBy("position")
    rows = mixed_df.select("source", "in_mix", "release", "slot", "deadline").collect()
    source_counts = Counter(row.source for row in rows if row.in_mix)
    assert source_counts == {"web": 25_000, "books": 25_000, "code": 9_971, "forum": 29}
    assert all(row.in_mix for row in rows[:60_000])
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_weights_apply_to_custom_size_column(spark):
    books = ["b" * (40 + n % 50) for n in range(90)]
    posts = ["p" * (n % 9) for n in range(900)]
    docs = documents(
        spark, [*books, *posts, None], sources=["books"] * 90 + ["forum"] * 901
    )
    mixed_df = mix_sources(
        docs, {"books": 3, "forum": 1}, block_size=100, size="n_chars"
    )
    mix_rows = mixed_df.filter("in_mix").orderBy("position").collect()
    running_sizes = Counter()
    assert len({row.position for row in mix_rows}) == len(mix_rows)
    for row in mix_rows:
        assert (row.block, row.position % 100) == divmod(running_sizes[row.source], 100)
        running_sizes[row.source] += row.n_chars or 1
        assert abs(running_sizes["books"] - 0.75 * running_sizes.total()) < 100 + 89
    assert running_sizes["books"] == sum(map(len, books))


@pytest.mark.parametrize("flooding_id", [None, 7])
def test_rows_with_duplicate_ids_are_spread_across_mix(spark, flooding_id):
    docs = documents(
        spark, list(map(str, range(600))), [flooding_id] * 200 + list(range(8, 408))
    )
    rows = mix_sources(docs, {"web": 1}).collect()
    assert sorted(row.position for row in rows) == list(range(600))
    assert {row.position // 60 for row in rows if row.doc_id == flooding_id} == set(
        range(10)
    )


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 30_000, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="eights"):
        mix_sources(make_corpus(spark, a=1, b=1), weights)
