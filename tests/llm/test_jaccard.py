"""Test the PartEnum join and its connected components against an all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.llm.arrays import mix64, lengths_to_offsets
from roadwatch.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from roadwatch.llm.part_enum import PartEnum, ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_random_text,
)
from tests.support import assert_rows


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_components(texts):
    """Return (index, shingle count, component id) for each text by comparing all pairs."""
    shingle_sets = list(map(shingles, texts))
    labels = list(range(len(shingle_sets)))
    for a, set_a in enumerate(shingle_sets):
        for b, set_b in enumerate(shingle_sets[:a]):
            if (
                set_a
                and labels[a] != labels[b]
                and 5 * len(set_a & set_b) >= 4 * len(set_a | set_b)
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), labels))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(50)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def make_adversarial_texts():
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS",
        "two words more",
    ]
    texts += ["so " * 9, "so " * 5]
    for n_words in (6, 8, 9, 12, 20, 45, 80, 150, 400, 3000):
        base_text = make_random_text(n_words, n_words)
        texts += [
            apply_random_edits(base_text, rng.randint(0, 1 + n_words // 30), rng)
            for _ in range(8)
        ]
    # Prefix pairs on either side of the similarity threshold and a prefix chain, spanning size bands.
    for n_shingles in range(4, 120, 4):
        words = make_random_text(-n_shingles, 200, 999).split()
        superset_size = n_shingles * 5 // 4 + n_shingles // 4 % 2
        texts += [" ".join(words[: n + 4]) for n in (n_shingles, superset_size)]
    texts += [make_random_text(7, n_words) for n_words in range(40, 300, 8)]
    # Many variants of one text, only some meeting the threshold, and texts with a long common prefix.
    texts += [
        apply_random_edits(make_random_text(1, 100), rng.randint(0, 7), rng)
        for _ in range(150)
    ]
    texts += [
        f"{make_random_text(2, 60)} {make_random_text(1000 + n, rng.randint(4, 30))}"
        for n in range(60)
    ]
    rng.shuffle(texts)
    return texts


def test_matches_brute_force(spark):
    texts = make_adversarial_texts()
    components_df = jaccard_components(documents(spark, texts))
    assert list(
        map(tuple, collect_sorted_by_id(components_df))
    ) == brute_force_components(texts)


def test_matches_brute_force_with_hot_signatures_and_small_blocks(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr("roadwatch.llm.signature_census._PACKETS_PER_MAILING", 2)
    monkeypatch.setattr("roadwatch.llm.signature_census._ENTRIES_PER_MAILING", 1000)
    texts = make_adversarial_texts()
    components_df = jaccard_components(documents(spark, texts), block_shingles=800)
    assert list(
        map(tuple, collect_sorted_by_id(components_df))
    ) == brute_force_components(texts)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts, expected = make_adversarial_texts(), []
    shingle_sets = list(map(shingles, texts))
    canonical_ids = [
        i
        for i, shingle_set in enumerate(shingle_sets)
        if shingle_set and shingle_sets.index(shingle_set) == i
    ]
    for b, set_b in enumerate(shingle_sets):
        for a in (a for a in canonical_ids if a < b):
            similarity = len(shingle_sets[a] & set_b) / len(shingle_sets[a] | set_b)
            if similarity >= (0.8 if b in canonical_ids else 1):
                expected.append((a, b, similarity))
    assert_rows(jaccard_pairs(documents(spark, texts), block_shingles=3000), expected)


@settings(max_examples=500, deadline=None)
@given(
    st.integers(1, 150), st.floats(0, 1), st.integers(51, 100), st.integers(0, 2**40)
)
def test_sets_at_threshold_share_a_signature_after_pruning(
    n_shared, left_fraction, threshold_pct, seed
):
    n_different = n_shared * 100 // threshold_pct - n_shared
    shingle_hashes = mix64(seed + np.arange(n_shared + n_different))
    n_left = round(left_fraction * n_different)
    pair = [
        np.sort(shingle_hashes[: n_shared + n_left]),
        np.sort(shingle_hashes[n_left:]),
    ]
    shingle_sets = ShingleSets(
        np.concatenate(pair), lengths_to_offsets(list(map(len, pair)))
    )
    signatures = PartEnum(Fraction(threshold_pct, 100)).sign(shingle_sets)

    # In the worst case, the shared signatures are pruned first.
    shared_signatures = set.intersection(
        *(set(signatures.values[signatures.sets == n]) for n in (0, 1))
    )
    remaining, drop_counts = [set(), set()], Counter()
    for signature, set_idx, scheme, max_drops in sorted(zip(*signatures)):
        if signature in shared_signatures:
            drop_counts[set_idx, scheme] += 1
            if drop_counts[set_idx, scheme] > max_drops:
                remaining[set_idx].add(signature)
    assert remaining[0] & remaining[1]


def test_handles_duplicate_and_null_ids(spark):
    text_a = make_random_text(1, 50)
    text_b = make_random_text(2, 50)
    text_c = make_random_text(3, 50)
    ids = [1, 5, 5, 9, 7, 7, None, 8, 8]
    docs = documents(
        spark,
        [text_a, text_a, text_b, text_b + " end", text_c, text_c, text_a, None, None],
        ids,
    )
    components = Counter(jaccard_components(docs).drop("n_shingles").collect())
    assert components == {
        (1, 1): 1,
        (5, 1): 2,
        (9, 1): 1,
        (7, 7): 2,
        (None, None): 1,
        (8, 8): 2,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        7: 1,
        None: 1,
        8: 1,
    }
