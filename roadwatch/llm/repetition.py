"""Quality filtering based on within-document repetition, measured with a suffix array."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    to_list_array,
    to_struct_array,
    list_sums,
    is_run_start,
    list_parent_indices,
)
from roadwatch.llm.columns import apply_text_udf, with_struct_fields
from roadwatch.llm.spans import bind_once
from roadwatch.llm.words import Words

_METRICS_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_repeat_words BIGINT, repeat_chars BIGINT, "
    "longest_repeat BIGINT, repeat_spans ARRAY<STRUCT<start: INT, end: INT>>"
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"


class QualityRules(NamedTuple):
    """Quality thresholds. A *repeat* is a recurring sequence of at least ``repeat_words`` words."""

    repeat_words: int = 5
    min_words: int = 10
    max_repeat_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 100


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics over each full text and flag whether it passes ``rules``.

    Words are split on ASCII whitespace. Adds these columns, in one scan with no shuffle:

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line);
    - ``repeat_spans``: the union of all occurrences of the maximal repeats, in code points;
    - ``n_repeat_words`` and ``repeat_chars``: the words and word characters in those spans;
    - ``covered_fraction``: ``repeat_chars`` divided by ``word_chars``;
    - ``longest_repeat``: the length in words of the longest repeat, whose occurrences may overlap;
    - ``base_failed``: the text has too few words, or too many of them are in repeats;
    - ``kept``: the base checks pass, and the covered fraction and longest repeat are within limits.

    A null or empty text scores 0 on every metric and fails. Rows are evaluated independently.
    """
    compute_metrics = partial(_measure_repeats, min_words=rules.repeat_words)
    with_metrics = with_struct_fields(
        docs, apply_text_udf(compute_metrics, _METRICS_SCHEMA)
    )
    text = F.coalesce("text", F.lit(""))
    n_words = F.col("n_words")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER_PATTERN)
    )
    n_dup_lines = bind_once(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )
    covered_fraction = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    is_within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return with_metrics.withColumns(
        {
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
            "n_dup_lines": n_dup_lines.cast("long"),
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & is_within_limits,
        }
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    The last symbol must be unique. Prefix doubling sorts only the suffixes that are still tied,
    and the ranks from each round then give the LCP lengths by binary descent.
    """
    suffix_array = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    unsorted_indices = suffix_array.copy()
    keys = symbols
    ranks = []
    while unsorted_indices.size:
        sort_order = np.argsort(keys)
        suffix_array[unsorted_indices] = suffixes = suffix_array[unsorted_indices][
            sort_order
        ]
        is_group_start = is_run_start(keys[sort_order])
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(unsorted_indices * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted_indices = unsorted_indices[tied]
        suffixes = suffixes[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32 | rank[suffixes + (1 << len(ranks))]
        )
        ranks.append(rank)

    # Each pair of adjacent suffixes starts the descent at the deepest level where their ranks tie.
    ties_by_level = [np.arange(max(len(suffix_array) - 1, 0))]
    for rank in ranks:
        pairs = ties_by_level[-1]
        ties_by_level.append(
            pairs[rank[suffix_array[pairs]] == rank[suffix_array[pairs + 1]]]
        )
    lcp = np.zeros(len(suffix_array), np.int64)
    for level in reversed(range(len(ranks))):
        rank = ranks[level]
        pairs = ties_by_level[level + 1]
        can_extend = (
            rank[suffix_array[pairs] + lcp[pairs]]
            == rank[suffix_array[pairs + 1] + lcp[pairs]]
        )
        lcp[pairs[can_extend]] += 1 << level
    return suffix_array, lcp


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that recurs in its text.

    This is the depth of the innermost LCP interval containing the word's suffix. Each text gets a
    disjoint alphabet and its own sentinel, so that one suffix array covers the whole batch.
    """
    encoded = words.values().dictionary_encode()
    text_indices = list_parent_indices(words.counts)
    positions = np.arange(len(words)) + text_indices
    symbols = list_parent_indices(words.counts + 1) * (len(encoded.dictionary) + 1)
    symbols[positions] += encoded.indices.to_numpy() + 1
    suffix_array, lcp = build_suffix_array(symbols)
    depths = np.zeros_like(lcp)
    depths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    return depths[positions]


def _measure_repeats(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = Words(texts)
    lengths = _repeat_lengths(words)
    # A repeat is maximal unless it is a suffix of one that starts a word earlier.
    starts = np.flatnonzero((lengths >= min_words) & (lengths >= np.roll(lengths, 1)))
    ends = starts + lengths[starts]
    text_indices = words.text_of(starts)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, text_indices, lengths[starts])

    is_span_start = is_run_start(text_indices) | (starts > np.roll(ends, 1))
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    char_starts, char_ends = words.spans(np.arange(len(words)))
    chars_before = np.append(0, np.cumsum(char_ends - char_starts))
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(chars_before[words.offsets]),
        n_repeat_words=list_sums(ends - starts, span_offsets),
        repeat_chars=list_sums(chars_before[ends] - chars_before[starts], span_offsets),
        longest_repeat=longest,
        repeat_spans=to_list_array(
            to_struct_array(start=char_starts[starts], end=char_ends[ends - 1]),
            text_indices,
            len(texts),
        ),
    )
