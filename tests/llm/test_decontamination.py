"""Test the Wu-Manber contamination search against a brute-force n-gram scan."""

import random
import re

import pytest

from roadwatch.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import frame

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        ngram_size = min(len(item), 13)
        ngrams = [
            item[start : start + ngram_size]
            for start in range(len(item) - ngram_size + 1)
            if item
        ]
        for start in range(len(words)):
            if words[start : start + ngram_size] in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        0 < len(words) <= 20 * len(hit_positions),
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 1500])
def test_matches_brute_force(spark, part_bytes):
    rng = random.Random(1)
    # A tiny vocabulary makes short items match by chance and causes many bucket collisions.
    items = [(n, make_random_text(n, rng.randint(2, 40), 4)) for n in range(60)]
    items += [
        (60, "naïve"),
        (61, None),
        (62, "..."),
        (None, "x" * 20_000),
        items[5],
        (5, "w3 w9"),
    ]
    texts = [make_random_text(100 + n, rng.randint(0, 300), 12) for n in range(40)]
    for _, item in items[:40]:
        excerpt = item.split()[rng.randint(0, 5) :][: rng.randint(10, 30)]
        texts.append(f"{make_random_text(item, 100)} é {', '.join(excerpt).upper()}")
    texts += EDGE_CASE_TEXTS

    result_df = find_contamination(
        documents(spark, texts), frame(spark, items, ITEM_SCHEMA), part_bytes=part_bytes
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual == [brute_force_contamination(text, items) for text in texts]
    assert {row[-1] for row in actual} == {True, False}


def test_distinguishes_items_with_same_template(spark):
    template = "which of these is the capital of land{} answer with one single word"
    items = [(n, template.format(n)) for n in range(5000)]
    items += [(5000 + n, f"name the capital of land{n}") for n in range(5000)]
    texts = [
        template.format(17),
        template.format("x"),
        f"{items[5003][1]} {items[4999][1]}",
    ]
    rows = collect_sorted_by_id(
        find_contamination(documents(spark, texts), frame(spark, items, ITEM_SCHEMA))
    )
    assert [(row.n_hit, row.item_ids) for row in rows] == [
        (13, ["17"]),
        (0, []),
        (18, ["4999", "5003"]),
    ]


def test_merges_partial_results_for_duplicate_and_edge_case_rows(
    spark, tiny_slices, no_broadcasts
):
    items = [(n, make_random_text(n, 20)) for n in range(8)]
    duplicate_docs = documents(
        spark, [" ".join(text for _, text in items)] * 30 + [None] * 30
    )
    docs = make_edge_case_documents(spark).unionByName(
        duplicate_docs, allowMissingColumns=True
    )
    result_df = find_contamination(
        docs, frame(spark, items, ITEM_SCHEMA), part_bytes=400
    )
    rows = result_df.collect()
    expected = {
        text: brute_force_contamination(text, items)
        for text in {row.text for row in rows}
    }
    assert len(rows) == 72 and result_df.columns[: len(docs.columns)] == docs.columns
    for row in rows:
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == expected[
            row.text
        ]


def test_hit_spans_threshold_and_document_boundaries(spark):
    texts = ["🙂 Red-Fox! and red fox red fox", "red", "fox"]
    texts += [
        f"red fox {make_random_text(1, 38)}",
        f"red fox {make_random_text(1, 39)}",
    ]
    docs = documents(spark, texts).coalesce(1)
    rows = collect_sorted_by_id(
        find_contamination(docs, frame(spark, [(1, "red fox")], ITEM_SCHEMA))
    )
    assert [texts[0][start:end] for start, end in rows[0].hit_spans] == [
        "Red-Fox",
        "red fox red fox",
    ]
    assert [row.contaminated for row in rows] == [True, False, False, True, False]


def test_empty_benchmark_has_no_matches(spark):
    [row] = find_contamination(
        documents(spark, ["a b"]), frame(spark, [], ITEM_SCHEMA)
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (2, 0, [], False)


def test_shared_instruction_reports_all_matching_item_ids(spark):
    instruction = make_random_text(0, 100)
    item_ids = [f"{n:04}" for n in range(3000)]
    items = [
        (item_id, f"{instruction} {make_random_text(item_id, 20)}")
        for item_id in item_ids
    ]
    benchmark_df = frame(
        spark, [*items, (None, "no id")], "item_id STRING, text STRING"
    )
    docs = documents(
        spark, [make_random_text("0007", 20), "no id", *[instruction] * 40]
    )
    single_match, null_id_match, *shared_matches = collect_sorted_by_id(
        find_contamination(docs, benchmark_df)
    )
    assert (single_match.n_hit, single_match.item_ids) == (20, ["0007"])
    assert (null_id_match.n_hit, null_id_match.item_ids) == (2, [])
    assert all((row.n_hit, row.item_ids) == (100, item_ids) for row in shared_matches)
