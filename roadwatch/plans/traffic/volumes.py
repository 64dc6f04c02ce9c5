"""Approximate distinct vehicle counts, stored as HyperLogLog sketches that can be rolled up."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import hour_no
from roadwatch.sources.tables import read_reports, write_table
from roadwatch.sources.workspace import resolve_output_folder

# A HyperLogLog sketch of 2 ** 14 buckets has a standard error of 0.8% and takes at most 16 kB.
_SKETCH_BITS = 14


def vehicle_sketch() -> Column:
    """Aggregate a group's vehicle ids into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg("vid", _SKETCH_BITS)


def build_hourly_vehicle_sketches(reports: DataFrame) -> DataFrame:
    """Build one ``sketch`` of vehicle ids per highway and hour."""
    hourly_groups = reports.groupBy("xway", hour_no("time_s").alias("hour_no"))
    return hourly_groups.agg(vehicle_sketch().alias("sketch"))


def approx_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles over a cube of highway and hour; a null key marks a total."""
    vehicle_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.cube("xway", "hour_no").agg(vehicle_count.alias("approx_vehicles"))


def run_approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a vehicle sketch per highway and hour, then estimate all counts from the sketches."""
    sketches = build_hourly_vehicle_sketches(read_reports(spark, data_dir))
    stored_sketches = write_table(
        sketches, resolve_output_folder(spark, output_dir), "vehicle_sketches"
    )
    return approx_distinct_vehicles(stored_sketches)
