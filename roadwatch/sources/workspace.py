"""Working storage that outlives executors: the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import is_local
from roadwatch.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temp_folder_tracker: ContextVar[files.FolderTracker | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadwatch-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared folder."""
    return files.join_path(
        get_shared_folder(spark), "roadwatch", f"{label}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path in the shared folder."""
    if output_dir is None:
        return new_folder_path(spark, "output")
    if not output_dir.strip():
        raise ValueError("The output folder is blank")
    return output_dir


def checkpoint_to_table(rows: DataFrame) -> DataFrame:
    """Materialize rows as a table in the shared folder and read them back to truncate lineage.

    Unlike ``DataFrame.checkpoint``, a table gives the planner accurate size statistics and allows
    column pruning. It is deleted on application exit, or by :func:`short_lived_checkpoints`.
    """
    with temporary_folder(rows.sparkSession, "checkpoint") as folder:
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder path to write in a ``with`` block. It has a checkpoint's lifetime."""
    tracker = _temp_folder_tracker.get() or files.FolderTracker(spark)
    folder = new_folder_path(spark, label)
    tracker.claim(folder)
    yield folder
    tracker.release_at_exit(folder)


@contextmanager
def short_lived_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's checkpoints on exit. Results must be written inside the block."""
    tracker = files.FolderTracker(spark)
    try:
        with _track_temp_folders(tracker):
            yield
    finally:
        tracker.release_all()


@contextmanager
def _track_temp_folders(own: files.FolderTracker) -> Iterator[None]:
    token = _temp_folder_tracker.set(own)
    try:
        yield
    finally:
        _temp_folder_tracker.reset(token)


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, keeping only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._last = files.FolderTracker(spark)

    def store(self, state: DataFrame) -> DataFrame:
        """Checkpoint the new state and delete the previous one, which becomes unreadable."""
        previous_tracker, self._last = self._last, files.FolderTracker(
            state.sparkSession
        )
        with _track_temp_folders(self._last):
            checkpointed = checkpoint_to_table(state)
        previous_tracker.release_all()
        return checkpointed


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows inside a ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
