"""Test secret scanning against a Python regex reference. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm.secret_scan import find_secrets, max_window_entropy
from roadwatch.llm.spans import redact_spans
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import get_physical_plan

ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def key(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def brute_force(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_brute_force(spark):
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "🙂",
    ]
    fragments += ["AKIA", "Q7W8E9", "9f86d081884c7d65", "hunter2", "token=", "é"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "AKIA" + "Z" * 11,
        "AKIA" + "Z" * 12,
        f"é {'a' * 32} {'b' * 31} " * 700,
    ]
    kinds = set()
    for text, row in zip(
        texts, collect_sorted_by_id(find_secrets(documents(spark, texts))), strict=True
    ):
        spans = [span[:3] for span in row.secret_spans if span.kind != "entropy"]
        assert spans == brute_force(text or "")
        kinds.update(span.kind for span in row.secret_spans)
    assert kinds == {"assign", "access", "hex", "entropy"}


def test_incremental_entropy_matches_brute_force(spark):
    def compute_entropy(window):
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    texts = [key(n, 20 + 3 * n, "+ab09Zz_"[: 1 + n % 8]) for n in range(30)] + [
        key(0, 500)
    ]
    entropy_df = documents(spark, texts).withColumn(
        "bits", max_window_entropy(F.col("text"), 20)
    )
    for text, bits in entropy_df.select("text", "bits").collect():
        expected = max(
            compute_entropy(text[start : start + 20]) for start in range(len(text) - 19)
        )
        assert bits == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("window", [7, 8, 31, 32])
def test_window_of_identical_characters_does_not_corrupt_other_counts(spark, window):
    char_runs = "".join(
        chr(code) * (window + 2) for code in range(ord("+"), ord("z") + 1)
    )
    entropy_df = documents(spark, [char_runs, char_runs[::-1]]).select(
        max_window_entropy(F.col("text"), window)
    )
    probabilities = window // 2 / window, 1 - window // 2 / window
    expected = -sum(p * math.log2(p) for p in probabilities)
    assert [bits for (bits,) in entropy_df.collect()] == pytest.approx([expected] * 2)


def test_detects_random_keys_without_false_positives(spark):
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.printable[:62],
    ]
    secret_texts = [f"use {key(n, 36, alphabets[n % 3])} here" for n in range(150)]
    benign_texts = [
        "Donaudampfschifffahrtsgesellschaft getUserAccountByNameOrZipCode2",
        "/usr/local/share/python3/dist-packages/quick_brown_fox MAX_RETRY_BACKOFF_JITTER_SECONDS",
        "123e4567-e89b-12d3-a456-426614174000 31415926535897932384626433",
        f"sha384-{key(1, 64)} {key(2, 20)}EXAMPLE {'aB3' * 4000} {'word-' * 4000}",
    ]
    rows = collect_sorted_by_id(
        find_secrets(documents(spark, benign_texts + secret_texts))
    )
    assert [row.secret_spans for row in rows[:4]] == [[]] * 4
    detected = [
        [span[:3] for span in row.secret_spans] == [("entropy", 4, 40)]
        for row in rows[4:]
    ]
    assert sum(detected) >= 147


def test_custom_allow_list_suppresses_only_entropy_matches(spark):
    docs = documents(
        spark, [f"pub_{key(1, 30)}", f"sec_{key(1, 30)}", f"token=pub_{key(1, 30)}"]
    )
    rows = collect_sorted_by_id(find_secrets(docs, allow_list=["^pub_"]))
    kinds = [[span.kind for span in row.secret_spans] for row in rows]
    assert kinds == [[], ["entropy"], ["assign"]]


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"\ufeff🙂 token = {'ab12' * 10}, é AKIA{'Z' * 16}", "plain", None]
    scanned_df = find_secrets(documents(spark, texts))
    redacted_df = scanned_df.withColumn(
        "text", redact_spans(F.col("text"), F.col("secret_spans"))
    )
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        "\ufeff🙂 <ASSIGN>, é <ACCESS>",
        "plain",
        None,
    ]
    assert not re.search("Python|Exchange", get_physical_plan(redacted_df))
