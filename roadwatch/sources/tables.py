"""Read the Parquet input tables in a data folder and write plain Parquet output."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.schema import ARCHIVE_SCHEMA, FIELDS, REPORT_SCHEMA
from roadwatch.sources import files

SCHEMAS = {
    "position_reports": ARCHIVE_SCHEMA,
    "feed_lines": "line_id BIGINT, file_id BIGINT, delivery_no INT, line STRING",
    "report_corrections": (
        f"correction_id BIGINT, report_id BIGINT, is_delete BOOLEAN, {REPORT_SCHEMA}"
    ),
    "vehicle_records": (
        "record_id BIGINT, vid BIGINT, valid_from_s INT, plate STRING, vehicle_class STRING, "
        "fleet_id BIGINT"
    ),
    "road_segments": (
        "xway BIGINT, seg INT, start_pos BIGINT, end_pos BIGINT, lanes INT, limit_mph INT, "
        "has_station BOOLEAN"
    ),
    "interchanges": (
        "ramp_id BIGINT, from_xway BIGINT, from_seg INT, to_xway BIGINT, to_seg INT, ramp_s INT"
    ),
    "control_sections": (
        "section_id BIGINT, xway BIGINT, first_seg INT, last_seg INT, limit_mph INT"
    ),
    "work_zones": (
        "zone_id BIGINT, xway BIGINT, dir INT, segs ARRAY<INT>, from_s INT, to_s INT, limit_mph INT"
    ),
    "patrol_calls": (
        "call_id BIGINT, time_s INT, vid BIGINT, xway BIGINT, dir INT, seg INT, finding STRING, "
        "note STRING"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table listed in :data:`SCHEMAS` from the file or folder ``<table_name>.parquet``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        files.join_path(data_dir, f"{table_name}.parquet")
    )


def is_complete() -> Column:
    """Check that all eight report fields are non-null, allowing Parquet predicate pushdown."""
    return reduce(and_, (F.isnotnull(name) for name in FIELDS))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive's complete reports, including duplicates, as the detectors expect."""
    return read_table(spark, data_dir, "position_reports").filter(is_complete())


def list_delivery_numbers(df: DataFrame) -> list[int]:
    """List the distinct delivery numbers in ascending order. There is one per half hour."""
    return sorted(row[0] for row in df.select("delivery_no").distinct().collect())


def write_table(
    df: DataFrame, output_dir: str, table_name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the table ``table_name`` in the output folder and read it back."""
    path = files.join_path(output_dir, table_name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
