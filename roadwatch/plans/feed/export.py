"""Export the archive as a normalised text feed that the report job can read."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.functions.lines import formatted_line
from roadwatch.sources.tables import read_reports
from roadwatch.sources.text import read_lines, write_lines
from roadwatch.sources.workspace import resolve_output_folder


def export_feed(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write one comma-separated line per report to the ``feed`` folder, and read the lines back."""
    path = write_lines(
        reports.select(formatted_line().alias("line")), output_dir, "feed"
    )
    return read_lines(reports.sparkSession, path)


def run_feed_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive's complete reports as a text feed."""
    return export_feed(
        read_reports(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
