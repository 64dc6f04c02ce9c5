"""Find signatures shared by multiple documents, with their document count and minimum doc id.

Nearly every signature is unique, and there is about one per word of the corpus. As rows they would
be larger than the text, so they are shuffled as compressed packets, one per *bucket* of signatures,
and only shared signatures are returned as rows. Within a bucket a signature is identified by a
31-bit code. A collision merges two signatures, which can add candidates but never drops any.

With a very large number of buckets, each packet would hold a single entry. In that case packets are
first addressed to bucket ranges, then split further in another shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import mix64, is_run_start, find_sorted_indices
from roadwatch.llm.columns import iter_text_chunks
from roadwatch.llm.part_enum import PartEnum, Signatures, build_shingle_sets
from roadwatch.operators.slicing import sample_for_planning
from roadwatch.session import get_shuffle_partitions

_ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("code", "<i4"),
        ("doc_id", "<i8"),
        ("scheme", "i1"),
        ("spare", "<i4"),
    ]
)
_PACKET_SCHEMA = "address INT, packet BINARY"
_SIGNATURE_COUNTS_SCHEMA = (
    "doc_id BIGINT, scheme TINYINT, spare INT, n_holders BIGINT, pivot BIGINT, n BIGINT"
)
_SHINGLES_PER_BUCKET = 2_000_000
_ENTRIES_PER_MAILING = 1_000_000
_PACKETS_PER_MAILING = 4096
# Caps the lookup table sent to every task. Hot signatures beyond the cap are counted normally.
_MAX_HOT_SIGNATURES = 1_000_000
_COUNT_SENTINEL = 1 << 48


class _HotSignatures(NamedTuple):
    """Sampled statistics for signatures too frequent for one bucket, sorted by value."""

    values: np.ndarray
    n_holders: np.ndarray
    pivots: np.ndarray


def count_shared_signatures(
    texts_df: DataFrame, signer: PartEnum, width: int, n_shingles: int
) -> DataFrame:
    """Count shared signatures (``n``) per ``doc_id`` and ``scheme``, grouped by their statistics.

    ``n_holders`` is the number of documents with a signature and ``pivot`` is their minimum id. Hot
    signatures take both values from a sample and are salted across all buckets. This does not
    affect results, which only require every document with a signature to get the same two values.
    """
    sign = partial(_compute_signatures, signer=signer, width=width)
    sample_df, stride = sample_for_planning(texts_df)
    hot_df = (
        sample_df.mapInArrow(
            partial(_to_signature_batches, sign=sign), "value BIGINT, doc_id BIGINT"
        )
        .groupBy("value")
        .agg((F.count("*") + _COUNT_SENTINEL).alias("n_holders"), F.min("doc_id"))
        .filter(F.col("n_holders") > _COUNT_SENTINEL + 2 * stride)
        .orderBy(F.desc("n_holders"), "value")
        .limit(_MAX_HOT_SIGNATURES)
    )
    hot = _HotSignatures(
        *(column.to_numpy() for column in hot_df.toArrow().sort_by("value").columns)
    )
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    n_buckets = max(n_partitions, n_shingles // _SHINGLES_PER_BUCKET)
    stride = 1
    while n_buckets > stride * _PACKETS_PER_MAILING:
        stride *= _PACKETS_PER_MAILING

    def build_packets(df: DataFrame, get_entries: Callable, stride: int) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _iter_packet_batches(get_entries(batches), stride),
            _PACKET_SCHEMA,
        )

    packets_df = build_packets(
        texts_df,
        partial(_assign_buckets, sign=sign, hot=hot, n_buckets=n_buckets),
        stride,
    )
    while stride := stride // _PACKETS_PER_MAILING:
        rebalanced_df = packets_df.hint("rebalance", "address").sortWithinPartitions(
            "address"
        )
        packets_df = build_packets(rebalanced_df, _deserialize_entries, stride)
    buckets = packets_df.repartitionById(n_partitions, "address").groupBy("address")
    return buckets.applyInArrow(
        lambda bucket: _count_bucket_signatures(bucket, hot), _SIGNATURE_COUNTS_SCHEMA
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], signer: PartEnum, width: int
) -> Iterator[tuple[Signatures, np.ndarray]]:
    """Yield the signatures of each text chunk, with the document id of each signature."""
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            signatures = signer.sign(build_shingle_sets(batch["text"][chunk], width))
            yield signatures, batch["doc_id"][chunk].to_numpy()[signatures.sets]


def _to_signature_batches(
    batches: Iterator[pa.RecordBatch], sign
) -> Iterator[pa.RecordBatch]:
    for signatures, doc_ids in sign(batches):
        yield pa.record_batch(
            {"value": signatures.values.view(np.int64), "doc_id": doc_ids}
        )


def _assign_buckets(
    batches: Iterator[pa.RecordBatch], sign, hot: _HotSignatures, n_buckets: int
) -> Iterator[np.ndarray]:
    """Assign signatures to buckets. Hot signatures are salted and coded as ``~index`` in ``hot``."""
    for signatures, doc_ids in sign(batches):
        values = signatures.values
        entries = np.empty(len(values), _ENTRY_DTYPE)
        entries["code"], entries["doc_id"] = values >> np.uint64(33), doc_ids
        entries["scheme"], entries["spare"] = signatures.schemes, signatures.spares
        hot_indices = find_sorted_indices(hot.values, values.view(np.int64))
        salted_rows = np.flatnonzero(hot_indices >= 0)
        entries["code"][salted_rows] = ~hot_indices[salted_rows]
        values[salted_rows] += mix64(doc_ids[salted_rows])
        entries["bucket"] = values.astype(np.uint32) % np.uint32(n_buckets)
        yield entries


def _iter_packet_batches(
    entry_batches: Iterator[np.ndarray], stride: int
) -> Iterator[pa.RecordBatch]:
    """Buffer entries and serialize them by address, a range of ``stride`` consecutive buckets."""
    buffer = bytearray()
    for entries in entry_batches:
        buffer += entries.data
        if len(buffer) >= _ENTRIES_PER_MAILING * _ENTRY_DTYPE.itemsize:
            yield _serialize_entries(np.frombuffer(buffer, _ENTRY_DTYPE), stride)
            buffer = bytearray()
    if buffer:
        yield _serialize_entries(np.frombuffer(buffer, _ENTRY_DTYPE), stride)


def _serialize_entries(entries: np.ndarray, stride: int) -> pa.RecordBatch:
    """Build one packet per address, transposing entries into byte planes so ids compress well."""
    addresses = entries["bucket"] // stride
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max())), kind="stable"
    )
    group_starts = np.flatnonzero(is_run_start(addresses[order]))
    rows = entries.view(np.uint8).reshape(len(entries), -1)
    compressor = zstandard.ZstdCompressor(1)
    byte_planes = (
        rows.take(indices, axis=0).T.tobytes()
        for indices in np.split(order, group_starts[1:])
    )
    packets = list(map(compressor.compress, byte_planes))
    return pa.record_batch(
        {"address": addresses[order[group_starts]].view(np.int32), "packet": packets}
    )


def _deserialize_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for packet in batch["packet"]:
            byte_planes = np.frombuffer(
                zstandard.decompress(packet.as_buffer()), np.uint8
            )
            yield np.frombuffer(
                byte_planes.reshape(_ENTRY_DTYPE.itemsize, -1).T.tobytes(), _ENTRY_DTYPE
            )


def _count_bucket_signatures(bucket: pa.Table, hot: _HotSignatures) -> pa.Table:
    entries = np.frombuffer(
        b"".join(_deserialize_entries(bucket.to_batches())), _ENTRY_DTYPE
    )
    sort_keys = entries["code"].astype(np.int64) << 32
    sort_keys += np.arange(len(entries))
    sort_keys.sort()
    is_group_start = is_run_start(sort_keys >> 32)
    is_singleton = (
        is_group_start & np.append(is_group_start[1:], True) & (sort_keys >= 0)
    )
    shared = entries[sort_keys[~is_singleton] & 0xFFFFFFFF]

    codes, group_starts, counts = np.unique(
        shared["code"], return_index=True, return_counts=True
    )
    doc_counts = counts.copy()
    pivots = np.minimum.reduceat(shared["doc_id"], group_starts)
    hot_indices = ~codes[codes < 0]
    doc_counts[: len(hot_indices)], pivots[: len(hot_indices)] = (
        hot.n_holders[hot_indices],
        hot.pivots[hot_indices],
    )
    columns = {
        name: np.ascontiguousarray(shared[name])
        for name in ("doc_id", "scheme", "spare")
    }
    columns |= {
        "n_holders": np.repeat(doc_counts, counts),
        "pivot": np.repeat(pivots, counts),
    }
    grouped = pa.table(columns).group_by(list(columns), use_threads=False)
    return grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
