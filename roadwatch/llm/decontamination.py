"""Benchmark decontamination: detect n-gram overlap between documents and benchmark items."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from roadwatch.llm.columns import (
    apply_text_udf,
    make_temp_column_names,
    with_struct_fields,
)
from roadwatch.llm.words import NON_ALPHANUMERIC, Words
from roadwatch.llm.wu_manber import WuManber, deduplicate_ngrams
from roadwatch.operators.joins import salted_join
from roadwatch.sources.workspace import checkpoint_to_table

_MATCHES_SCHEMA = "n_words BIGINT, hits ARRAY<STRUCT<word: INT, start: INT, end: INT>>, item_ids ARRAY<STRING>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    min_hit_percent: int = 5,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Search each document's full text for n-grams from benchmark items (``item_id``, ``text``).

    Text is split into words on ASCII punctuation, control characters and spaces, and A-Z is
    lowercased. An n-gram is ``ngram_size`` consecutive words of an item, or the entire item if it
    is shorter. A word is a *hit* if it falls within any matched n-gram. Adds ``n_words``,
    ``n_hit``, ``hit_spans`` (matched spans, as code point offsets), ``item_ids`` (distinct, sorted
    strings) and ``contaminated`` (true if there are hits and they make up at least
    ``min_hit_percent`` percent of the words).

    The search index (about 35 bytes per word) is sent to every task, so the benchmark is split into
    partitions of about ``part_bytes`` of text. Each partition costs one scan, and a single
    partition requires no shuffle.

    Null texts have no words and never match. Items with a null id produce hits but are omitted
    from ``item_ids``. Duplicate items count once, and duplicate documents each keep their row.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        "text IS NOT NULL"
    )
    n_bytes = items_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    n_parts = math.ceil(n_bytes / part_bytes)

    def match_partition(part_id: int) -> Column:
        part_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_parts) == part_id
        ).distinct()
        return apply_text_udf(
            _BenchmarkIndex(part_df.toArrow(), ngram_size).match, _MATCHES_SCHEMA
        )

    [matches_col] = make_temp_column_names(docs, "found")
    if n_parts == 1:
        matches_df = docs.withColumn(matches_col, match_partition(0))
    else:
        matches_df = _with_merged_hits(
            docs, matches_col, map(match_partition, range(n_parts))
        )
    n_words = F.col(matches_col)["n_words"]
    hits = F.col(matches_col)["hits"]
    n_hit = F.size(hits).cast("long")
    result_struct = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        _merge_hit_spans(hits).alias("hit_spans"),
        F.sort_array(F.col(matches_col)["item_ids"]).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )
    return with_struct_fields(matches_df, result_struct).drop(matches_col)


def _with_merged_hits(
    docs: DataFrame, matches_col: str, match_exprs: Iterator[Column]
) -> DataFrame:
    """Add the merged hits of several searches. All but one are checkpointed per distinct text."""
    key_col, extra_col = make_temp_column_names(docs, "text_key", "more")
    keyed_df = docs.withColumn(key_col, F.sha2("text", 256))
    inline_expr = next(match_exprs)
    partition_dfs = (
        checkpoint_to_table(
            keyed_df.select(key_col, expr.alias(extra_col))
            .filter(F.size(F.col(extra_col)["hits"]) > 0)
            .distinct()
        )
        for expr in match_exprs
    )
    array_fields = ("hits", "item_ids")
    agg_exprs = (
        F.flatten(F.collect_list(F.col(extra_col)[name])).alias(name)
        for name in array_fields
    )
    hits_df = (
        reduce(DataFrame.union, partition_dfs)
        .groupBy(key_col)
        .agg(F.struct(*agg_exprs).alias(extra_col))
    )
    merged = F.col(matches_col)
    for name in array_fields:
        field = F.col(matches_col)[name]
        merged = merged.withField(
            name, F.coalesce(F.array_union(field, F.col(extra_col)[name]), field)
        )
    merged = merged.withField("hits", F.sort_array(merged["hits"]))
    joined_df = salted_join(keyed_df, checkpoint_to_table(hits_df), [key_col], "left")
    return (
        joined_df.withColumn(matches_col, inline_expr)
        .withColumn(matches_col, merged)
        .drop(key_col, extra_col)
    )


def _merge_hit_spans(hits: Column) -> Column:
    """Merge the spans of consecutive matched words."""

    def find_boundary_hits(step: int) -> Column:
        return F.filter(
            hits,
            lambda hit, i: ~F.get(hits, i + step)["word"].eqNullSafe(
                hit["word"] + step
            ),
        )

    return F.zip_with(
        find_boundary_hits(-1),
        find_boundary_hits(1),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


class _BenchmarkIndex:
    """Search index over the distinct n-grams of benchmark items."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = Words(items["text"].combine_chunks(), NON_ALPHANUMERIC, lower=True)
        encoded = words.values().dictionary_encode()
        hashes = words.hashes()
        ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = ids.dictionary
        item_codes = ids.indices.fill_null(-1).to_numpy()

        # Build one matcher per n-gram width, since one short item would reduce every shift.
        widths = np.minimum(words.counts, ngram_size)
        self._searches = []
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            ngram_counts = words.counts[rows] - width + 1
            starts = concat_ranges(words.offsets[rows], ngram_counts)
            unique_starts, pattern_ids = deduplicate_ngrams(
                encoded.indices.to_numpy(), hashes, starts, width
            )
            item_idx = np.repeat(item_codes[rows], ngram_counts)
            postings = _PostingLists(
                pattern_ids[item_idx >= 0], item_idx[item_idx >= 0], len(unique_starts)
            )
            self._searches.append(
                (WuManber(encoded, hashes, unique_starts, width), postings)
            )

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched words and matching item ids for each text."""
        words = Words(texts, NON_ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        is_hit = np.zeros(len(words), bool)
        text_item_pairs = [np.zeros((2, 0), np.int32)]
        for matcher, postings in self._searches:
            starts, pattern_ids = matcher.search(words, hashes)
            is_hit[starts[:, None] + np.arange(matcher.width)] = True
            text_item_pairs.append(postings.quoted(words.text_of(starts), pattern_ids))

        hit_idx = np.flatnonzero(is_hit)
        text_idx, (start, end) = words.text_of(hit_idx), words.spans(hit_idx)
        hits = to_struct_array(
            word=hit_idx - words.offsets[text_idx], start=start, end=end
        )
        matched_text_idx, item_idx = _distinct_pairs(*np.hstack(text_item_pairs))
        return to_struct_array(
            n_words=words.counts,
            hits=to_list_array(hits, text_idx, len(texts)),
            item_ids=to_list_array(
                self._item_ids.take(item_idx), matched_text_idx, len(texts)
            ),
        )


class _PostingLists:
    """Deduplicated posting lists that map each pattern to the items containing it.

    When thousands of items share an instruction, all of its n-grams have the same posting list. A
    text containing that instruction then scans the list once rather than once per n-gram.
    """

    def __init__(self, pattern_ids: np.ndarray, item_idx: np.ndarray, n_patterns: int):
        pattern_ids, item_idx = _distinct_pairs(pattern_ids, item_idx)
        offsets = item_idx.itemsize * np.searchsorted(
            pattern_ids, np.arange(n_patterns + 1)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(item_idx)]
        postings = pa.Array.from_buffers(
            pa.large_binary(), n_patterns, buffers
        ).dictionary_encode()
        self._list_of = postings.indices.to_numpy()
        self._sizes = (
            pc.binary_length(postings.dictionary).to_numpy() // item_idx.itemsize
        )
        self._firsts = lengths_to_offsets(self._sizes)
        self._items = np.frombuffer(
            b"".join(postings.dictionary.to_pylist()), item_idx.dtype
        )

    def quoted(
        self, text_idx: np.ndarray, pattern_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text, pattern) matches into (text, item) index pairs."""
        text_idx, list_ids = _distinct_pairs(text_idx, self._list_of[pattern_ids])
        sizes = self._sizes[list_ids]
        return (
            np.repeat(text_idx, sizes),
            self._items[concat_ranges(self._firsts[list_ids], sizes)],
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate pairs of non-negative 32-bit integers."""
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[is_run_start(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)
