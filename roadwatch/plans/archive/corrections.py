"""Merge corrections into the archive. Each one updates, inserts or deletes a whole report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.series import Series
from roadwatch.schema import FIELDS, REPORT_SCHEMA
from roadwatch.sources import files
from roadwatch.sources.batches import KeyedTable
from roadwatch.sources.tables import read_table
from roadwatch.sources.workspace import checkpoint_to_table, resolve_output_folder

_SCHEMA = (
    f"report_id BIGINT, {REPORT_SCHEMA}, correction_id BIGINT, is_delete BOOLEAN, "
    "is_original BOOLEAN"
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the correction with the highest ``correction_id`` for each report."""
    columns = ["correction_id", "is_delete", *FIELDS]
    return corrections.groupBy("report_id").agg(
        *(F.max_by(name, "correction_id").alias(name) for name in columns)
    )


class CorrectedArchive:
    """An archive table with one row per report that accepts corrections in any order or batching.

    Each row stores the id of the last correction applied, and deleted reports remain as tombstones.
    A replayed or out-of-order correction therefore cannot overwrite newer data or undo a delete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(
            spark, files.join_path(folder, "archive"), _SCHEMA, ["report_id"]
        )

    def create(self, archive: DataFrame) -> None:
        """Create the table from the uncorrected archive, unless it already exists."""
        originals = Series.of_distinct(archive, ["report_id"], FIELDS).rows
        metadata_cols = {
            "correction_id": F.lit(None).cast("long"),
            "is_delete": F.lit(False),
            "is_original": F.lit(True),
        }
        self._table.create(originals.withColumns(metadata_cols))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert a batch of corrections atomically, writing only the affected reports."""
        latest = checkpoint_to_table(get_latest_corrections(corrections))
        existing = self._table.read(matching=latest.select("report_id")).select(
            "report_id", F.col("correction_id").alias("applied_id"), "is_original"
        )
        self._table.write(
            latest.join(existing, "report_id", "left")
            .filter(
                F.isnull("applied_id") | (F.col("applied_id") < F.col("correction_id"))
            )
            .fillna({"is_original": False})
        )

    def reports(self) -> DataFrame:
        """Return the non-deleted reports, each with its ``origin``: kept, updated or inserted."""
        origin = (
            F.when(F.isnull("correction_id"), "kept")
            .when(F.col("is_original"), "updated")
            .otherwise("inserted")
        )
        active = self._table.read().filter(~F.col("is_delete"))
        return active.select(
            "report_id", *FIELDS, "correction_id", origin.alias("origin")
        )


def run_archive_merge_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the archive as a table, and merge the corrections into it."""
    archive = CorrectedArchive(spark, resolve_output_folder(spark, output_dir))
    archive.create(read_table(spark, data_dir, "position_reports"))
    archive.merge(read_table(spark, data_dir, "report_corrections"))
    return archive.reports()
