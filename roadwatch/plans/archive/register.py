"""Point-in-time lookups and history for the vehicle register's effective-dated records."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.operators.joins import as_of_join
from roadwatch.operators.series import Series
from roadwatch.operators.totals import max_of, last_of, min_of
from roadwatch.sources.tables import read_table, write_table
from roadwatch.sources.workspace import resolve_output_folder


def with_vehicle_record(
    reports: DataFrame, vehicle_records: DataFrame, *columns: str
) -> DataFrame:
    """Add ``record_id`` and ``columns`` from the vehicle record in effect at each report's time.

    They are null if no record is in effect. Ties on ``valid_from_s`` go to the highest ``record_id``.
    """
    versions = vehicle_records.select("vid", "valid_from_s", "record_id", *columns)
    joined = as_of_join(reports, versions, ["vid"], at="time_s", since="valid_from_s")
    return joined.drop("valid_from_s")


def normalise_plate(plate: Column) -> Column:
    """Remove spaces and hyphens and uppercase ASCII letters; return null if the result is empty."""
    cleaned = F.translate(plate, string.ascii_lowercase + " -", string.ascii_uppercase)
    return F.nullif(cleaned, F.lit(""))


def vehicle_history(vehicle_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's plate, class and fleet.

    Periods have no gaps or overlaps. Each runs from ``valid_from_s`` until ``valid_to_s``, which is
    null for the current one. A change only to the plate's formatting does not start a new period.
    """
    attributes = F.struct(
        normalise_plate(F.col("plate")).alias("plate"), "vehicle_class", "fleet_id"
    )
    record = F.struct("record_id", attributes.alias("details"))
    versions = Series.of_distinct(
        vehicle_records, ["vid"], ["valid_from_s"], record=max_of(record)
    )
    periods = (
        versions.with_previous("record")
        .with_next("valid_from_s")
        .runs(
            continues=F.col("record.details") == F.col("prev_record.details"),
            valid_from_s=min_of("valid_from_s"),
            valid_to_s=last_of("next_valid_from_s"),
            details=last_of("record.details"),
        )
    )
    return periods.select("vid", "valid_from_s", "valid_to_s", "details.*")


def run_vehicle_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the vehicle register as an SCD Type 2 history table."""
    periods = vehicle_history(read_table(spark, data_dir, "vehicle_records"))
    return write_table(
        periods, resolve_output_folder(spark, output_dir), "vehicle_history"
    )
