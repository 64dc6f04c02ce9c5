"""Size shuffles and scans to bound the rows per task, regardless of input size.

Adaptive query execution (AQE) sizes tasks by compressed bytes. Reports compress so well that such
a task gets millions of rows, which expand to twenty times that size when grouped and sorted.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from roadwatch.session import changed_settings
from roadwatch.sources.workspace import checkpoint_to_table

TASK_ROWS_SETTING = "spark.roadwatch.taskRows"
DEFAULT_TASK_ROWS = 500_000

# A slight overestimate of one report's size in a Parquet file.
_REPORT_BYTES = 16
# Matches the number of small files per task under Spark's default settings.
_FILES_PER_TASK = 32
# Approximate in-memory copies per row in a task that groups and sorts; a shuffle write holds one.
_IN_MEMORY_COPIES = 3


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` rows: either 1 or a multiple of the core count."""
    if n_rows <= get_max_task_rows(spark):
        return 1
    n_cores = spark.sparkContext.defaultParallelism
    return math.ceil(n_rows / get_max_task_rows(spark) / n_cores) * n_cores


def bounded_scan_config(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings that limit a scan task to about :func:`get_max_task_rows` reports.

    Assumes that no input file contains more reports than that.
    """
    return _build_scan_config(get_max_task_rows(spark))


def bounded_task_config(spark: SparkSession) -> dict[str, str]:
    """Return :func:`bounded_scan_config` plus a matching AQE advisory shuffle partition size."""
    n_bytes = get_max_task_rows(spark) * _REPORT_BYTES
    return {
        **bounded_scan_config(spark),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(n_bytes),
    }


def bounded_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint the result of shuffling reports, also bounding the scan tasks that feed it.

    A map task writing more than 200 shuffle partitions buffers all its rows to sort them by
    partition. Spark sizes scans at execution time, so the bound cannot be stored in a lazy plan.
    """
    spark = df.sparkSession
    with changed_settings(
        spark, _build_scan_config(_IN_MEMORY_COPIES * get_max_task_rows(spark))
    ):
        return checkpoint_to_table(df)


def _build_scan_config(n_reports: int) -> dict[str, str]:
    n_bytes = n_reports * _REPORT_BYTES
    return {
        "spark.sql.files.maxPartitionBytes": str(n_bytes),
        "spark.sql.files.openCostInBytes": str(math.ceil(n_bytes / _FILES_PER_TASK)),
    }


def repartition_if_needed(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by key into enough partitions for about ``n_rows`` rows, unless one is enough.

    After repartitioning, a groupBy or window over those keys needs no additional shuffle.
    """
    n_tasks = compute_task_count(df.sparkSession, n_rows)
    return df if n_tasks == 1 else df.repartition(n_tasks, *keys)
