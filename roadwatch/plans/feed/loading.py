"""Load the raw feed into typed tables, with line-level or file-level validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.lines import rejection_message
from roadwatch.operators.joins import anti_join
from roadwatch.plans.feed.parsing import classify_lines, screen_lines, valid_reports
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources import files
from roadwatch.sources.batches import AppendTable
from roadwatch.sources.tables import read_table, write_table
from roadwatch.sources.workspace import resolve_output_folder


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each invalid line's rejection reason and the error a strict job would fail with."""
    message = rejection_message(F.col("reason"), F.col("line"))
    return (
        screen_lines(lines, "line_id", "file_id")
        .withColumn("message", message)
        .drop("line")
    )


def ingest_feed(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to ``reports`` and invalid lines to ``quarantine``; return ``reports``."""
    write_table(
        screen_lines(lines, "line_id", "file_id", "delivery_no"),
        output_dir,
        "quarantine",
    )
    return write_table(
        valid_reports(classify_lines(lines.drop("file_id"))), output_dir, "reports"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Mark each file ``accepted`` if all its lines are valid; otherwise report its first error."""
    first_errors = (
        get_rejected_lines(lines)
        .groupBy("file_id")
        .agg(
            F.min("line_id").alias("bad_line_id"),
            F.min_by("message", "line_id").alias("message"),
        )
    )
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("n_lines"))
    is_accepted = F.isnull("bad_line_id")
    return line_counts.join(first_errors, "file_id", "left").select(
        "file_id",
        "n_lines",
        is_accepted.alias("accepted"),
        F.when(is_accepted, F.col("n_lines")).otherwise(0).alias("n_loaded"),
        "bad_line_id",
        "message",
    )


def loaded_reports(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the target table of :func:`load_valid_files`."""
    schema = f"line_id BIGINT, file_id BIGINT, delivery_no INT, {REPORT_SCHEMA}"
    return AppendTable(spark, files.join_path(output_dir, "loaded_reports"), schema)


def load_valid_files(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append valid files that are not already loaded; one invalid line rejects the whole file.

    Returns the result of :func:`validate_files` and also writes it to the ``verdicts`` table. A
    rejected file can be fixed and resubmitted.
    """
    table = loaded_reports(lines.sparkSession, output_dir)
    validation_results = write_table(validate_files(lines), output_dir, "verdicts")
    rejected_files = validation_results.filter(~F.col("accepted")).select("file_id")
    skipped_files = rejected_files.union(table.read().select("file_id"))
    table.write(
        valid_reports(classify_lines(anti_join(lines, skipped_files, "file_id")))
    )
    return validation_results


def run_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw feed into a typed table, and quarantine invalid lines."""
    return ingest_feed(
        read_table(spark, data_dir, "feed_lines"),
        resolve_output_folder(spark, output_dir),
    )


def run_feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid line of the raw feed with the error that it would cause."""
    return get_rejected_lines(read_table(spark, data_dir, "feed_lines"))


def run_feed_strict_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw feed, accepting or rejecting each file as a whole."""
    lines = read_table(spark, data_dir, "feed_lines")
    return load_valid_files(lines, resolve_output_folder(spark, output_dir))
