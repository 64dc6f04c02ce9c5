"""Store a corpus as token ids: one wavelet matrix file per shard, plus a manifest of their order."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.arrays import lengths_to_offsets
from roadwatch.llm.columns import iter_text_chunks
from roadwatch.llm.encoding import Encoder
from roadwatch.llm.wavelet import WaveletMatrix, write_matrix
from roadwatch.operators.series import Series
from roadwatch.operators.totals import sum_of
from roadwatch.session import get_shuffle_partitions
from roadwatch.sources import files
from roadwatch.sources.workspace import checkpoint_to_table, short_lived_checkpoints

_MANIFEST = "manifest"
_DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
_TEXT_BYTES_PER_BATCH = 2 << 20


class TokenShards:
    """A folder of token shards on a file system accessible to both Spark and Arrow.

    Positions are global token offsets from the start of the first shard.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 8 << 20,
        task_bytes: int = 64 << 20,
    ) -> TokenShards:
        """Tokenize each full text, append ``end_id`` and write to a new folder in ``doc_id`` order.

        A single shuffle range-partitions by id, with about ``task_bytes`` of text per task. A shard
        holds whole documents and is flushed once it reaches ``shard_tokens``. Each task attempt
        uses unique file names, and files are only committed by the manifest, which is written last,
        so a lost executor leaves orphaned files at worst.

        A null text is treated as empty and yields only the end id. Null ids sort first, and
        duplicate ids are ordered by text hash. An empty input produces an empty manifest.
        """
        spark = docs_df.sparkSession
        shards = cls(spark, folder)
        if files.exists(spark, files.join_path(folder, _MANIFEST)):
            raise FileExistsError(f"{folder} already holds token shards")
        files.make_folder(spark, folder)

        texts_df = docs_df.select(F.col("doc_id").cast("long"), "text").fillna(
            {"text": ""}
        )
        n_bytes = texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        n_partitions = max(
            spark.sparkContext.defaultParallelism, math.ceil(n_bytes / task_bytes)
        )
        keyed_df = texts_df.withColumn("tie", F.xxhash64("text"))
        partitioned_df = keyed_df.repartitionByRange(n_partitions, "doc_id", "tie")
        write_partition = partial(
            _write_shards,
            folder=shards._folder,
            definition=Path(tokenizer_path).read_text("utf-8"),
            end_id=end_id,
            shard_tokens=shard_tokens,
        )
        shards_df = partitioned_df.sortWithinPartitions("doc_id", "tie").mapInArrow(
            write_partition, "file STRING, n_docs BIGINT, n_tokens BIGINT"
        )
        with short_lived_checkpoints(spark):
            window_columns = {"all": F.lit(0), "place": F.monotonically_increasing_id()}
            shard_series = Series.of(
                checkpoint_to_table(shards_df.withColumns(window_columns)),
                ["all"],
                ["place"],
            )
            cumulative_df = shard_series.running(end=sum_of("n_tokens"))
            start = (F.col("end") - F.col("n_tokens")).alias("start")
            cumulative_df.select(*shards_df.columns, start).write.parquet(
                files.join_path(folder, _MANIFEST)
            )
        return shards

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start`` position."""
        return self._spark.read.parquet(files.join_path(self._folder, _MANIFEST))

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and token ``ids``.

        The ids are an array or, if ``packed``, the bytes of unsigned 32-bit little-endian integers.
        """

        def read_documents(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
            doc_ids, offsets = _read_document_index(matrix)
            tokens = matrix.tokens()
            if packed:
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(tokens),
                ]
                token_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
            else:
                token_ids = pa.ListArray.from_arrays(
                    offsets.astype(np.int32), tokens.view(np.int32)
                )
            doc_lengths = np.diff(offsets)
            yield {
                "doc_id": doc_ids,
                "start": start + offsets[:-1],
                "n_tokens": doc_lengths,
                "ids": token_ids,
            }

        ids_type = "BINARY" if packed else "ARRAY<INT>"
        return self._ask(
            read_documents,
            f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {ids_type}",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token``, reading two blocks per bit plane and shard."""
        query_tokens = np.unique(np.array(tokens, np.int64))

        def count_in_shard(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
            yield {
                "token": query_tokens,
                "n": np.array(list(map(matrix.rank, query_tokens)), np.int64),
            }

        shard_counts_df = self._ask(count_in_shard, "token BIGINT, n BIGINT")
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("count"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
            (doc_ids, offsets), local_positions = _read_document_index(
                matrix
            ), matrix.select(token)
            doc_indices = np.searchsorted(offsets, local_positions, side="right") - 1
            offsets_in_doc = local_positions - offsets[doc_indices]
            yield {
                "position": start + local_positions,
                "doc_id": doc_ids.take(doc_indices),
                "offset": offsets_in_doc,
            }

        return self._ask(
            find_occurrences, "position BIGINT, doc_id BIGINT, offset BIGINT"
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the ``token`` at each ``position``, skipping out-of-range positions."""
        query_positions = np.unique(np.array(positions, np.int64))

        def look_up_tokens(matrix: WaveletMatrix, start: int) -> Iterator[dict]:
            matched_positions = query_positions[
                slice(*np.searchsorted(query_positions, [start, start + len(matrix)]))
            ]
            yield {
                "position": matched_positions,
                "token": matrix.access(matched_positions - start),
            }

        return self._ask(look_up_tokens, "position BIGINT, token BIGINT")

    def _ask(
        self, query: Callable[[WaveletMatrix, int], Iterable[dict]], schema: str
    ) -> DataFrame:
        folder = self._folder

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = _resolve_filesystem(folder)
            for batch in batches:
                for shard in batch.to_pylist():
                    with fs.open_input_file(f"{root}/{shard['file']}") as file:
                        yield from map(
                            pa.record_batch, query(WaveletMatrix(file), shard["start"])
                        )

        manifest_df = self.manifest()
        return manifest_df.repartition(get_shuffle_partitions(self._spark)).mapInArrow(
            query_shards, schema
        )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path, which is not percent-encoded."""
    return FileSystem.from_uri(quote(folder, safe=":/@"))


def _read_document_index(matrix: WaveletMatrix) -> tuple[pa.Array, np.ndarray]:
    """Return a shard's document ids and their token offsets."""
    doc_index = pa.ipc.read_record_batch(
        pa.py_buffer(matrix.attachment()), _DOCUMENTS_SCHEMA
    )
    return doc_index["doc_id"], lengths_to_offsets(doc_index["n_tokens"].to_numpy())


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: str,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    # Avoid oversubscription: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder, (fs, root) = Encoder(definition), _resolve_filesystem(folder)
    doc_batches, token_batches = [], []

    def flush_shard() -> pa.RecordBatch:
        file_name = f"{uuid.uuid4().hex}.wm"
        doc_index = pa.concat_batches(doc_batches)
        tokens = np.concatenate(token_batches)
        doc_batches.clear()
        token_batches.clear()
        with fs.open_output_stream(f"{root}/{file_name}") as sink:
            write_matrix(sink, tokens, doc_index.serialize().to_pybytes())
        return pa.record_batch(
            {"file": [file_name], "n_docs": [len(doc_index)], "n_tokens": [len(tokens)]}
        )

    for batch in filter(len, batches):
        for chunk in iter_text_chunks(
            batch["text"], min(_TEXT_BYTES_PER_BATCH, shard_tokens)
        ):
            token_ids, counts = encoder.encode(batch["text"][chunk])
            terminated_ids = np.insert(
                token_ids, lengths_to_offsets(counts)[1:], end_id
            )
            token_batches.append(
                terminated_ids.astype(np.min_scalar_type(terminated_ids.max()))
            )
            doc_lengths = pa.array(counts + 1, pa.int64())
            doc_batches.append(
                pa.record_batch(
                    [batch["doc_id"][chunk], doc_lengths], schema=_DOCUMENTS_SCHEMA
                )
            )
            # The encoder's tables grow with each chunk, and Arrow's pool would retain the old buffers.
            pa.default_memory_pool().release_unused()
            if sum(map(len, token_batches)) >= shard_tokens:
                yield flush_shard()
    if token_batches:
        yield flush_shard()
