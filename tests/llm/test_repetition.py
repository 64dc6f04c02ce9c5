"""Test the suffix array and its repetition metrics against brute-force implementations."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadwatch.llm.repetition import QualityRules, judge_quality, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_random_text,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_matches_naive_sort(values):
    symbols = [*values, 0]
    suffix_array, lcp_array = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert list(lcp_array) == [
        len(commonprefix(pair)) for pair in zip(suffixes, [*suffixes[1:], []])
    ]


def brute_force_repetition_stats(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    suffixes = sorted(words[start:] for start in range(len(words)))
    longest_repeat = max(
        map(len, map(commonprefix, zip(suffixes, suffixes[1:]))), default=0
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeat_positions),
        "repeat_chars": sum(len(words[pos]) for pos in repeat_positions),
        "longest_repeat": longest_repeat if repeat_positions else 0,
        "base_failed": len(words) < 10 or 5 * len(repeat_positions) > len(words),
    }


def test_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        make_random_text(n, rng.randint(0, 200), rng.choice([2, 3, 5, 50]))
        for n in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[7],
        "so " * 900,
        "a|b\n \n \na|b\na|b\r\n\u00a0\n\u00a0\n<é> 5%",
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(judge_quality(documents(spark, texts))), strict=True
    ):
        expected = brute_force_repetition_stats(text or "")
        assert {name: row[name] for name in expected} == expected
        span_words = [
            word
            for start, end in row.repeat_spans
            for word in re.findall(WORD_PATTERN, text[start:end])
        ]
        assert len(span_words) == row.n_repeat_words


def test_quality_thresholds_apply_independently(spark):
    def repeat_passage(passage, n_filler_words):
        return f"{passage} {make_random_text(0, n_filler_words)} {passage}"

    long_words = " ".join(letter * 40 for letter in "abcde")
    texts = [
        repeat_passage(make_random_text(1, 30), 900),
        repeat_passage(make_random_text(1, 31), 900),
        repeat_passage(long_words, 100),
    ]
    texts += [make_random_text(2, 10), make_random_text(2, 9)]
    rows = collect_sorted_by_id(
        judge_quality(documents(spark, texts), QualityRules(max_longest_repeat=30))
    )
    assert [row.base_failed for row in rows] == [False, False, False, False, True]
    assert [row.kept for row in rows] == [True, False, False, True, False]
