"""Incremental tables written in numbered batches with exactly-once semantics.

Each batch is a folder written by one Spark job and is committed only once its ``_SUCCESS``
marker exists. Writes are therefore idempotent: an interrupted batch is invisible to readers and
is rewritten on retry, while a committed batch is skipped.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadwatch.operators.sizing import repartition_if_needed
from roadwatch.sources import files

DELETED_COLUMN = "is_deleted"
SNAPSHOT_INTERVAL = 32
_VERSION_COLUMN = "version_no"


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
        for f in to_struct_type(schema)
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _read_folders(
    spark: SparkSession,
    folders: list[str],
    schema: StructType,
    file_format="parquet",
    **options,
) -> DataFrame:
    if not folders:
        return create_empty_df(spark, schema)
    return spark.read.load(folders, file_format, schema, **options)


class AppendTable:
    """A Parquet table or CSV report with one ``batch=<n>`` folder per batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._path = path
        self._schema = to_struct_type(schema)
        self._format = file_format
        self._own = files.FolderTracker(spark)

    def folder(self, batch_no: int) -> str:
        """Return the path of a batch's folder."""
        return files.join_path(self._path, f"batch={batch_no}")

    def has(self, batch_no: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(
            self._spark, files.join_path(self.folder(batch_no), "_SUCCESS")
        )

    def batches(self, after: int | None = None) -> list[int]:
        """List committed batch numbers in ascending order, optionally only above ``after``."""
        batch_nos = files.list_partition_numbers(self._spark, self._path, "batch")
        return [n for n in batch_nos if (after is None or n > after) and self.has(n)]

    def last_batch(self) -> list[int]:
        """Return the latest committed batch number as a one-element list, or an empty list."""
        batch_nos = files.list_partition_numbers(self._spark, self._path, "batch")
        return next(([n] for n in reversed(batch_nos) if self.has(n)), [])

    def next_batch_no(self) -> int:
        """Return the number that follows the latest committed batch."""
        return max(self.last_batch(), default=-1) + 1

    def write(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append a batch unless already committed; ``batch_no`` defaults to the next number."""
        if batch_no is None:
            batch_no = self.next_batch_no()
        if self.has(batch_no):
            return
        self._own.claim(self.folder(batch_no))
        writer = (
            df.select(*self._schema.names).write.format(self._format).mode("overwrite")
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(self.folder(batch_no))

    def read(self, batch_nos: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all of them by default."""
        folders = [
            self.folder(n) for n in (self.batches() if batch_nos is None else batch_nos)
        ]
        return _read_folders(self._spark, folders, self._schema, self._format)

    def retire(self, before: int) -> None:
        """Delete batches numbered below ``before``, but only those created by this run."""
        for batch_no in files.list_partition_numbers(self._spark, self._path, "batch"):
            if batch_no < before:
                self._own.release(self.folder(batch_no))


class Backlog:
    """A buffer of pending rows, stored as a Parquet table with one folder per batch.

    Every ``fold_every`` batches, the pending rows are compacted and the rest are discarded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        fold_every: int = SNAPSHOT_INTERVAL,
    ):
        self._added = AppendTable(spark, files.join_path(path, "added"), schema)
        self._folded = AppendTable(spark, files.join_path(path, "folded"), schema)
        self._fold_every = fold_every

    def has(self, batch_no: int) -> bool:
        """Return whether a batch has been added. Only reliable for the latest batch."""
        return self._added.has(batch_no)

    def add(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch unless already committed, and read it back."""
        self._added.write(df, batch_no)
        return self._added.read([batch_no])

    def read(self) -> DataFrame:
        """Read all pending rows, plus those processed since the last compaction."""
        compacted = self._folded.read(self._folded.last_batch())
        return compacted.union(self._added.read(self._unfolded()))

    def trim(self, is_pending: Column, batch_no: int) -> None:
        """Compact the backlog if due, keeping the rows still pending after the latest batch."""
        if len(self._unfolded()) >= self._fold_every:
            self._folded.write(self.read().filter(is_pending), batch_no)
            self.retire(before=batch_no)

    def retire(self, before: int) -> None:
        """Delete batches numbered below ``before``, but only those created by this run."""
        self._added.retire(before)
        self._folded.retire(before)

    def _unfolded(self) -> list[int]:
        return self._added.batches(after=max(self._folded.last_batch(), default=None))


class PartitionedLog:
    """A Parquet table partitioned as ``<column>=<n>/batch=<n>``, read a few partitions at a time.

    Rewriting a batch overwrites it, so an interrupted write can be retried safely.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_col: str):
        self._spark = spark
        self._path = path
        self._column = partition_col
        self._schema = to_struct_type(f"{schema}, {partition_col} INT, batch BIGINT")

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch using dynamic partition overwrite."""
        writer = (
            df.withColumn("batch", F.lit(batch_no)).select(*self._schema.names).write
        )
        writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, "overwrite", partitionBy=[self._column, "batch"])

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing any other folder."""
        partition_paths = (
            files.join_path(self._path, f"{self._column}={n}") for n in partitions or ()
        )
        folders = [self._path] if partitions is None else partition_paths
        existing_folders = [
            folder for folder in folders if files.exists(self._spark, folder)
        ]
        return _read_folders(
            self._spark, existing_folders, self._schema, basePath=self._path
        )


class KeyedTable:
    """A merge-on-read Parquet table with one row per non-null key, supporting upserts and deletes.

    An upsert writes only the changed rows; a read merges the latest change for each key into the
    latest snapshot. Every ``snapshot_every`` upserts, the changes are compacted into a new
    snapshot and files superseded by the previous compaction are deleted. If ``partition_by`` names
    an integer key column, each of its values has separate snapshots, so reads can prune partitions
    and compaction rewrites only the partitions that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._schema = to_struct_type(schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._partition = F.col(partition_by) if partition_by else F.lit(0)
        self._snapshot_folder = files.join_path(path, "snapshots")
        self._fold_folder = files.join_path(path, "folds")
        self._snapshots: dict[int, AppendTable] = {}
        self._changes = AppendTable(
            spark,
            files.join_path(path, "changes"),
            f"{schema}, {DELETED_COLUMN} BOOLEAN, {_VERSION_COLUMN} BIGINT",
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot unless the table has already been created."""
        if not self._folds():
            self._fold(
                -1, df, lambda partition: df.filter(self._partition == partition)
            )

    def has(self, batch_no: int) -> bool:
        """Return whether a change batch has been applied. Only reliable for recent batches."""
        return self._changes.has(batch_no)

    def has_any_before(self, batch_no: int) -> bool:
        """Return whether any batch numbered below ``batch_no`` has been applied."""
        return (
            min(self._folds() or self._changes.batches(), default=batch_no) < batch_no
        )

    def write(self, changes: DataFrame, batch_no: int | None = None) -> None:
        """Atomically upsert one row per key; a row with ``is_deleted`` true deletes its key.

        Batch numbers must increase. A batch that has already been applied is skipped.
        """
        if batch_no is None:
            batch_no = self._changes.next_batch_no()
        if self.has(batch_no):
            return
        if len(uncompacted := self._unfolded()) >= self._snapshot_every:
            self._fold(
                uncompacted[-1],
                self._changes.read(uncompacted),
                lambda partition: self.read(None, [partition]),
            )
            self._changes.retire(before=uncompacted[0])
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, F.lit(False))
        self._changes.write(
            changes.withColumn(_VERSION_COLUMN, F.lit(batch_no).cast("long")), batch_no
        )

    def read(
        self, matching: DataFrame | None = None, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, or only the given ``partitions``, as of the latest committed upsert.

        ``matching`` holds values for a subset of the key columns and limits the read to those keys.
        """
        uncompacted = self._unfolded()
        changes = self._changes.read(uncompacted)
        if partitions is None:
            partitions = files.list_partition_numbers(
                self._spark, self._snapshot_folder, "partition"
            )
        else:
            changes = changes.filter(self._partition.isin(list(partitions)))
        snapshot_tables = map(self._snapshots_of, partitions)
        snapshot_paths = [
            table.folder(batch_no)
            for table in snapshot_tables
            for batch_no in table.last_batch()
        ]
        snapshot = _read_folders(self._spark, snapshot_paths, self._schema)
        if matching is not None:
            lookup_keys = matching.distinct()
            snapshot = snapshot.join(lookup_keys, lookup_keys.columns, "left_semi")
            changes = changes.join(lookup_keys, lookup_keys.columns, "left_semi")
        value_cols = [
            name
            for name in [*self._schema.names, DELETED_COLUMN]
            if name not in self._keys
        ]
        n_changes = changes.count() if uncompacted and matching is None else 0
        versions = repartition_if_needed(changes, n_changes, *self._keys)
        latest_changes = versions.groupBy(*self._keys).agg(
            *(F.max_by(name, _VERSION_COLUMN).alias(name) for name in value_cols)
        )
        unchanged = snapshot.join(changes, self._keys, "left_anti")
        upserted = latest_changes.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
        return unchanged.unionByName(upserted).select(*self._schema.names)

    def _folds(self) -> list[int]:
        return files.list_partition_numbers(self._spark, self._fold_folder, "batch")

    def _unfolded(self) -> list[int]:
        return self._changes.batches(after=max(self._folds(), default=None))

    def _snapshots_of(self, partition: int) -> AppendTable:
        path = files.join_path(self._snapshot_folder, f"partition={partition}")
        return self._snapshots.setdefault(
            partition, AppendTable(self._spark, path, self._schema)
        )

    def _fold(
        self,
        batch_no: int,
        changes: DataFrame,
        read_partition: Callable[[int], DataFrame],
    ) -> None:
        """Snapshot each changed partition. Until all are written, reads apply changes twice."""
        for (partition,) in changes.select(self._partition).distinct().collect():
            snapshots = self._snapshots_of(partition)
            snapshots.retire(before=max(snapshots.last_batch(), default=batch_no))
            snapshots.write(read_partition(partition), batch_no)
        files.write_if_absent(
            self._spark, files.join_path(self._fold_folder, f"batch={batch_no}"), ""
        )
