"""Base class for streaming jobs, covering the output folder, query lifecycle and stored result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadwatch.operators.sizing import compute_task_count
from roadwatch.schema import ARCHIVE_SCHEMA, MAX_TIME_S
from roadwatch.session import changed_settings, is_local, get_shuffle_partitions
from roadwatch.sources import files
from roadwatch.sources.text import validate_paths, stream_lines
from roadwatch.sources.workspace import resolve_output_folder

CHECKPOINT_DIR = "_checkpoint"
STATE_DIR = "_state"

# Default allowed lateness; reports are known to arrive about two hours late.
DEFAULT_DELAY_S = 3 * 3600

# Sentinel arrival time for end of input: later than any report time plus any delay or gap.
END_OF_INPUT_S = 8 * MAX_TIME_S

_STREAMING = "org.apache.spark.sql.execution.streaming"
_PLAIN_FILE_MANAGER = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"


def stream_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream typed reports from the Parquet files that arrive under ``folder``."""
    return spark.readStream.schema(ARCHIVE_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def _get_query_settings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return defaults for unset session configs. A query copies the config when it starts."""
    # Merge sessions within each partition, so hot keys shuffle sessions instead of raw reports.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if is_local(spark):
        # Each partition has a state store, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    if is_local(spark) and files.qualify_path(spark, folder).startswith("file:"):
        # On a local disk, the default file manager spawns several shell commands per rename.
        defaults["spark.sql.streaming.checkpointFileManagerClass"] = _PLAIN_FILE_MANAGER
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def _get_state_settings(spark: SparkSession, batch_rows: int) -> dict[str, str]:
    """Return config that raises the state partition count if ``batch_rows`` requires it."""
    n_partitions = max(
        get_shuffle_partitions(spark), compute_task_count(spark, batch_rows)
    )
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


class LiveJob(ABC):
    """A streaming query that resumes from the checkpoint in its folder (a new folder by default).

    Input is typed reports, or raw feed lines if ``reads_text`` is set, in arrival order.
    """

    reads_text = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self._signals, self._finished = self.path(STATE_DIR, "signals"), self.path(
            STATE_DIR, "finished"
        )
        self._stream: DataFrame | None = None
        self._batch_rows = 0

    def path(self, *parts: str) -> str:
        """Return a path under the job's folder."""
        return files.join_path(self.folder, *parts)

    def expect_batches_of(self, n_rows: int) -> None:
        """Set the expected micro-batch size, used to choose the number of state partitions.

        Spark fixes the partition count when a query first starts and never adjusts it.
        """
        self._batch_rows = n_rows

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        self._stream = stream
        if files.exists(self.spark, self._finished):
            stream = stream.filter(
                F.raise_error("Input after this job was finished").isNull()
            )
        writer = self._writer(stream).option(
            "checkpointLocation", self.path(CHECKPOINT_DIR)
        )
        with (
            changed_settings(self.spark, _get_query_settings(self.spark, self.folder)),
            changed_settings(
                self.spark, _get_state_settings(self.spark, self._batch_rows)
            ),
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def watch(self, input_dir: str, **trigger) -> StreamingQuery:
        """Start or resume the query on files arriving under ``input_dir``, which must exist."""
        validate_paths(self.spark, input_dir, self.folder)
        read_stream = stream_lines if self.reads_text else stream_reports
        return self.start(read_stream(self.spark, input_dir), **trigger)

    @contextmanager
    def watching(self, input_dir: str) -> Iterator[StreamingQuery]:
        """Run the query on ``input_dir`` and stop it when the ``with`` block exits."""
        query = self.watch(input_dir)
        try:
            yield query
        finally:
            query.stop()

    def finish(self, query: StreamingQuery) -> None:
        """Permanently mark the end of input, flush pending output and stop the query."""
        query.processAllAvailable()
        with self._ending_input():
            query = query if query.isActive else self.start(self._stream)
            query.processAllAvailable()
            query.stop()

    def run_to_end(self, input_dir: str) -> None:
        """Process the files under ``input_dir`` as the final input and flush pending output."""
        validate_paths(self.spark, input_dir, self.folder)
        with self._ending_input():
            self.watch(input_dir, availableNow=True).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _until_end(self, reports: DataFrame) -> DataFrame:
        """Union the stream with two end-of-input sentinel rows that only have ``received_s`` set.

        The second advances the watermark past the first, and therefore past all other rows.
        """
        files.make_folder(self.spark, self._signals)
        sentinel_times = F.explode(F.lit([END_OF_INPUT_S, 2 * END_OF_INPUT_S])).alias(
            "received_s"
        )
        sentinels = self.spark.readStream.text(self._signals).select(sentinel_times)
        return reports.unionByName(sentinels, allowMissingColumns=True)

    @contextmanager
    def _ending_input(self) -> Iterator[None]:
        files.write_if_absent(
            self.spark, files.join_path(self._signals, "end_of_input"), "end\n"
        )
        yield
        files.write_if_absent(self.spark, self._finished, "")
