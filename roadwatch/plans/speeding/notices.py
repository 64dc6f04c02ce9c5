"""Speeding fine notices, addressed to the vehicle's registered keeper at the time of the offence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.archive.register import with_vehicle_record
from roadwatch.plans.speeding.radar import RADAR_LIMIT_MPH, compute_fines_with_report_id
from roadwatch.sources import files
from roadwatch.sources.batches import AppendTable
from roadwatch.sources.tables import read_reports, read_table, write_table
from roadwatch.sources.workspace import checkpoint_to_table, resolve_output_folder


def build_fine_notices(
    reports: DataFrame, vehicle_records: DataFrame, limit_mph: int = RADAR_LIMIT_MPH
) -> DataFrame:
    """Join each fine to its point-in-time vehicle record and add a notice status.

    ``status`` is ``ready``, ``unregistered`` (no record) or ``no_plate`` (null plate). There is no
    fallback to an older record's plate, as it may belong to a different registered keeper.
    """
    enriched_fines = with_vehicle_record(
        compute_fines_with_report_id(reports, limit_mph),
        vehicle_records,
        "plate",
        "fleet_id",
    )
    status = (
        F.when(F.isnull("record_id"), "unregistered")
        .when(F.isnull("plate"), "no_plate")
        .otherwise("ready")
    )
    return enriched_fines.withColumn("status", status)


def issue_notices(notices: DataFrame, output_dir: str) -> DataFrame:
    """Append new, ready notices to ``notices`` and write other pending ones to ``unaddressed``.

    Each run appends one batch, to be sent as a whole. Unaddressed fines are issued by a later run
    once a usable vehicle record exists. Returns the union of both tables.
    """
    issued = AppendTable(
        notices.sparkSession, files.join_path(output_dir, "notices"), notices.schema
    )
    pending = checkpoint_to_table(notices.join(issued.read(), "report_id", "left_anti"))
    is_ready = F.col("status") == "ready"
    issued.write(pending.filter(is_ready))
    unaddressed = write_table(pending.filter(~is_ready), output_dir, "unaddressed")
    return issued.read().unionByName(unaddressed)


def run_fine_notices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Issue one notice per speeding fine, writing fines with no addressee to a separate table."""
    records = read_table(spark, data_dir, "vehicle_records")
    notices = build_fine_notices(read_reports(spark, data_dir), records)
    return issue_notices(notices, resolve_output_folder(spark, output_dir))
