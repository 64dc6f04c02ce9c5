"""Gate-to-gate timing, which also covers vehicles too fast to report from every segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    displacement_metres,
    mph,
    seconds_since_previous_report,
    direction_sign,
)
from roadwatch.operators.series import Series
from roadwatch.operators.sizing import bounded_checkpoint
from roadwatch.schema import (
    DIRECTIONS,
    MAX_METRES_PER_SECOND,
    MAX_REPORT_GAP_S,
    TRACK_KEY,
)
from roadwatch.sources.tables import read_reports

# The positions at which segment 52 begins and segment 56 ends.
SECTION_GATES = (83_668, 91_713)


def find_gate_crossings(
    reports: DataFrame, gates: tuple[int, int] = SECTION_GATES
) -> DataFrame:
    """Find plausible steps that cross a gate and interpolate the crossing time, ``crossed_s``."""
    low, high = sorted(gates)
    valid_reports = reports.filter(F.col("dir").isin(*DIRECTIONS))
    steps = Series.of_distinct(
        valid_reports, TRACK_KEY, ["time_s", "pos"]
    ).with_previous("time_s", "pos")
    elapsed_s = seconds_since_previous_report()

    def forward_distance_to(position: Column | str) -> Column:
        return displacement_metres("prev_pos", position) * direction_sign()

    def build_crossing(is_exit: bool) -> Column:
        gate_distance_m = forward_distance_to(
            F.when((F.col("dir") == 0) == is_exit, high).otherwise(low)
        )
        is_crossed = (gate_distance_m > 0) & (
            gate_distance_m <= forward_distance_to("pos")
        )
        crossed_s = F.col(
            "prev_time_s"
        ) + elapsed_s * gate_distance_m / forward_distance_to("pos")
        return F.struct(
            F.lit(is_exit).alias("is_exit"),
            F.when(is_crossed, crossed_s).alias("crossed_s"),
        )

    return (
        steps.rows.filter(elapsed_s.between(1, MAX_REPORT_GAP_S))
        .filter(forward_distance_to("pos") <= elapsed_s * MAX_METRES_PER_SECOND)
        .select(
            *TRACK_KEY,
            "time_s",
            F.inline(F.array(build_crossing(False), build_crossing(True))),
        )
        .filter(F.isnotnull("crossed_s"))
    )


def section_crossing_speeds(
    reports: DataFrame, gates: tuple[int, int] = SECTION_GATES
) -> DataFrame:
    """Compute the average speed between each consecutive pair of entry and exit crossings.

    Uses positions only, not segments. ``time2`` is the time of the report that detected the exit.
    """
    crossings = bounded_checkpoint(find_gate_crossings(reports, gates))
    ordered_crossings = Series.of(crossings, TRACK_KEY, ["time_s", "is_exit"])
    length_m = F.lit(float(abs(gates[1] - gates[0])))
    return (
        ordered_crossings.with_previous("is_exit", "crossed_s")
        .rows.filter(F.col("is_exit") & ~F.col("prev_is_exit"))
        .select(
            *TRACK_KEY,
            F.col("time_s").alias("time2"),
            F.col("prev_crossed_s").alias("entry_s"),
            F.col("crossed_s").alias("exit_s"),
            mph(length_m, F.col("crossed_s") - F.col("prev_crossed_s")).alias(
                "avg_spd"
            ),
        )
    )


def run_section_crossing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average vehicle speeds between the two gates of the controlled section."""
    return section_crossing_speeds(read_reports(spark, data_dir))
