"""Replay stored deliveries through a streaming job, to backfill it or test its settings."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.functions.measures import wide
from roadwatch.operators.sizing import bounded_scan_config, get_max_task_rows
from roadwatch.schema import DELIVERY_S
from roadwatch.session import changed_settings
from roadwatch.sources import files
from roadwatch.sources.tables import read_table
from roadwatch.streaming.job import LiveJob

BATCH_ROWS_SETTING = "spark.roadwatch.replayRows"
DEFAULT_BATCH_ROWS = 20_000_000

# List on the driver: parallel listing runs a task per folder, too much overhead for one file each.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)
}
# With one open writer per output partition, tasks don't have to sort their rows by ``lot`` first.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class Replay:
    """Stages stored reports or feed lines in batches and moves them into a job's inbox in order.

    Each ``lot`` partition is one micro-batch of about ``spark.roadwatch.replayRows`` rows in
    arrival order, and may span deliveries unless ``by_delivery`` is set. With ``whole_files``, feed
    lines are regrouped into their original files, in order, which costs a shuffle. Reports are
    written and read in chunks of about ``spark.roadwatch.taskRows`` rows, and the job's state is
    partitioned to match, so a larger batch produces more tasks rather than larger ones.

    An interrupted replay resumes with the batches that are still staged. An uninterrupted replay
    deletes its copy of the data when it finishes.
    """

    def __init__(
        self,
        rows: DataFrame,
        job: LiveJob,
        *,
        by_delivery: bool = False,
        whole_files: bool = False,
    ):
        self._spark = job.spark
        self._job = job
        self._whole_files = whole_files
        self._waiting = job.path("replay", "waiting")
        self.inbox = job.path("replay", "inbox")
        self._landed = files.FolderTracker(self._spark)
        self._is_new = not files.exists(self._spark, self.inbox)
        if self._is_new:
            with changed_settings(
                self._spark, {} if whole_files else _CONCURRENT_WRITER_SETTINGS
            ):
                if job.reads_text:
                    self._lay_out_lines(
                        _assign_micro_batches(rows, "file_id", by_delivery), whole_files
                    )
                else:
                    batched = _assign_micro_batches(rows, "received_s", by_delivery)
                    writer = batched.write.option(
                        "maxRecordsPerFile", get_max_task_rows(self._spark)
                    )
                    writer.parquet(self._waiting, "overwrite", partitionBy="lot")
            files.make_folder(self._spark, self.inbox)

    def arrivals(self) -> Iterator[int]:
        """Move staged batches into the inbox one at a time, yielding each batch number."""
        for batch in self._lots():
            self._land(batch)
            yield batch

    def run(self) -> DataFrame:
        """Run the job to completion over all staged batches and return its result."""
        batches = self._lots()
        process_batches = (
            self._feed_run_by_run if self._whole_files else self._feed_one_query
        )
        listing_conf = _DRIVER_LISTING_SETTINGS if self._whole_files else {}
        scan_conf = {} if self._job.reads_text else bounded_scan_config(self._spark)
        if batches and not self._job.reads_text:
            self._job.expect_batches_of(self._largest_lot())
        with changed_settings(self._spark, {**listing_conf, **scan_conf}):
            if batches[:-1]:
                process_batches(batches[:-1])
            if batches:
                self._land(batches[-1])
            self._job.run_to_end(self.inbox)
        self._landed.release_all()
        return self._job.result()

    def _feed_one_query(self, batches: list[int]) -> None:
        with self._job.watching(self.inbox) as query:
            for batch in batches:
                self._land(batch)
                query.processAllAvailable()

    def _feed_run_by_run(self, batches: list[int]) -> None:
        """Run the job once per batch, since an idle query would repeatedly list every input file.

        A resumed query looks up its last micro-batch's files, so they are kept for one more run.
        """
        for previous_batch, batch in zip([None, *batches], batches):
            self._land(batch)
            self._job.watch(self.inbox, availableNow=True).awaitTermination()
            if previous_batch is not None:
                self._landed.release(self._in_inbox(previous_batch))

    def _lay_out_lines(self, lines: DataFrame, whole_files: bool) -> None:
        """Stage lines as text. They have no arrival time, so use their delivery's start time."""
        partition_cols = {
            "lot": F.col("lot"),
            "received_s": wide("delivery_no") * DELIVERY_S,
        }
        if whole_files:
            # Flip the sign bit and zero-pad so the hex names sort in signed numeric order.
            partition_cols["file"] = F.lpad(
                F.hex(F.col("file_id").bitwiseXOR(-(2**63))), 16, "0"
            )
        staged = lines.withColumns(partition_cols)
        if whole_files:
            staged = staged.repartition(*partition_cols).sortWithinPartitions(
                *partition_cols, "line_id"
            )
        writer = staged.select("line", *partition_cols).write
        writer.save(
            self._waiting, "text", "overwrite", partitionBy=list(partition_cols)
        )

    def _lots(self) -> list[int]:
        return files.list_partition_numbers(self._spark, self._waiting, "lot")

    def _largest_lot(self) -> int:
        """Return the row count of the largest staged batch, read from the Parquet footers."""
        staged = self._spark.read.schema("lot BIGINT").parquet(self._waiting)
        return staged.groupBy("lot").count().agg(F.max("count")).first()[0]

    def _in_inbox(self, batch: int) -> str:
        return files.join_path(self.inbox, f"lot-{batch}")

    def _land(self, batch: int) -> None:
        """Move a batch into the inbox with a single rename, so it appears atomically."""
        target_path = self._in_inbox(batch)
        if self._is_new:
            self._landed.claim(target_path)
        files.move(
            self._spark, files.join_path(self._waiting, f"lot={batch}"), target_path
        )


def _assign_micro_batches(
    rows: DataFrame, order_col: str, by_delivery: bool
) -> DataFrame:
    """Add an increasing batch number, ``lot``, assuming ``order_col`` is uniform in each delivery.

    The broadcast table has only one row per half hour.
    """
    batch_rows = int(
        rows.sparkSession.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    )
    sort_key = F.col(order_col).cast("double")
    n_rows = F.col("n_rows")
    capacity = F.ceil(n_rows / batch_rows) * batch_rows if by_delivery else n_rows
    delivery_stats = (
        rows.groupBy("delivery_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
        )
        .withColumn(
            "before", F.sum(capacity).over(Window.orderBy("delivery_no")) - capacity
        )
    )
    fraction = F.zeroifnull(
        F.try_divide(sort_key - F.col("low"), F.col("high") - F.col("low"))
    )
    batch = F.floor((F.col("before") + fraction * (n_rows - 1)) / batch_rows).alias(
        "lot"
    )
    return rows.join(F.broadcast(delivery_stats), "delivery_no").select(
        *rows.columns, batch
    )


def replay_archive(
    job: LiveJob,
    data_dir: str,
    *,
    by_delivery: bool = False,
    watched: Column | None = None,
) -> DataFrame:
    """Stream the archive in ``data_dir`` through a job.

    If the job's result depends only on reports matching ``watched``, that predicate is pushed down
    to the archive scan to avoid staging rows the job would discard.
    """
    archive = read_table(job.spark, data_dir, "position_reports")
    reports = archive if watched is None else archive.filter(watched)
    return Replay(reports, job, by_delivery=by_delivery).run()
