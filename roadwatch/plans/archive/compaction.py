"""Archive compaction: keep complete reports, deduplicate them and partition by hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import hour_no
from roadwatch.schema import FIELDS
from roadwatch.sources.tables import is_complete, read_table, write_table
from roadwatch.sources.workspace import resolve_output_folder


def compact_archive(archive: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the ``compacted`` table, and write incomplete reports to ``quarantine``.

    Reports are deduplicated on all eight fields, keeping the lowest ``report_id``. ``n_copies``
    holds each group's row count, so the two tables account for every row of the archive.
    """
    write_table(archive.filter(~is_complete()), output_dir, "quarantine")
    compacted = (
        archive.filter(is_complete())
        .groupBy(*FIELDS)
        .agg(F.min("report_id").alias("report_id"), F.count("*").alias("n_copies"))
        .select("report_id", *FIELDS, "n_copies", hour_no("time_s").alias("hour_no"))
        # Coalesce a small hourly partition into one file and split a skewed one across tasks.
        .hint("rebalance", "hour_no")
    )
    return write_table(compacted, output_dir, "compacted", "hour_no")


def run_archive_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the archive, partition it by hour and quarantine incomplete reports."""
    archive = read_table(spark, data_dir, "position_reports")
    return compact_archive(archive, resolve_output_folder(spark, output_dir))
