"""Reconcile the typed archive against the raw feed, which is the source of much of its data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.feed.parsing import classify_lines, valid_reports
from roadwatch.schema import FIELDS
from roadwatch.sources.tables import read_reports, read_table


def reconcile_feed_with_archive(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return reports whose feed count (``n_lines``) and archive count (``n_archived``) differ.

    Reports are joined on their eight parsed fields, regardless of line formatting. Reports found
    only in the archive are excluded, because many units do not use the text feed.
    """
    feed_counts = (
        valid_reports(classify_lines(lines))
        .groupBy(*FIELDS)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("n_lines"))
    )
    archive_counts = reports.groupBy(*FIELDS).agg(
        F.count_distinct("report_id").alias("n_archived")
    )
    return (
        feed_counts.join(archive_counts, list(FIELDS), "left")
        .fillna({"n_archived": 0})
        .filter(F.col("n_lines") != F.col("n_archived"))
        .select("first_line_id", *FIELDS, "n_lines", "n_archived")
    )


def run_feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's reports whose counts differ between the feed and the archive."""
    lines = read_table(spark, data_dir, "feed_lines")
    return reconcile_feed_with_archive(lines, read_reports(spark, data_dir))
