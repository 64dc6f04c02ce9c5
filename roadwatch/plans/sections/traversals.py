"""Average speed (distance over time) for each traversal of the controlled section.

A vehicle's reports inside the section are sessionized per highway and direction using an
inactivity gap. A *traversal* is a session with at least one report from every segment.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    MPH_PER_METRE_PER_SECOND,
    displacement_metres,
    mph,
    seconds_between,
    single_bit_mask,
)
from roadwatch.operators.sessions import sessions
from roadwatch.operators.totals import Aggregate, bit_or_of, max_of, min_of, row_count
from roadwatch.schema import MAX_REPORT_GAP_S, TRACK_KEY
from roadwatch.sources.tables import read_reports
from roadwatch.sources.text import write_report
from roadwatch.sources.workspace import resolve_output_folder

SECTION_LIMIT_MPH = 60
SECTION_REPORT = "avgspeedfines.csv"
TRAVERSAL_SCHEMA = (
    "time1 INT, time2 INT, vid BIGINT, xway BIGINT, dir INT, avg_spd DOUBLE"
)
_MASK_BITS = 64


@dataclass(frozen=True)
class Section:
    """Segments ``first_seg`` to ``last_seg`` of every highway, in both directions.

    ``gap_s`` is the maximum gap between reports in a session. ``mph_factor`` converts position
    units per second to mph, and must be overridden for feeds whose positions are not in metres.
    """

    first_seg: int = 52
    last_seg: int = 56
    gap_s: int = MAX_REPORT_GAP_S
    mph_factor: float = MPH_PER_METRE_PER_SECOND

    def __post_init__(self):
        if not self.segments:
            raise ValueError("A section cannot be without segments")

    @property
    def segments(self) -> range:
        """The segment numbers in ascending order."""
        return range(self.first_seg, self.last_seg + 1)

    @property
    def masks(self) -> dict[str, range]:
        """Bitmask column names mapped to the segments they track, one bit per segment."""
        offsets = range(0, len(self.segments), _MASK_BITS)
        return {
            f"seen_{offset}": self.segments[offset : offset + _MASK_BITS]
            for offset in offsets
        }

    @property
    def session_schema(self) -> str:
        """The session schema as a DDL string."""
        bounds_ddl = "time1 INT, time2 INT, min_pos BIGINT, max_pos BIGINT"
        masks_ddl = ", ".join(f"{name} BIGINT" for name in self.masks)
        return f"vid BIGINT, xway BIGINT, dir INT, {bounds_ddl}, {masks_ddl}"

    def holds_report(self) -> Column:
        """Return a predicate for reports inside the section."""
        return F.col("seg").between(self.first_seg, self.last_seg)

    def totals(self) -> dict[str, Aggregate]:
        """Return the session aggregates: min and max position, and the segment bitmasks."""
        aggs = {"min_pos": min_of("pos"), "max_pos": max_of("pos")}
        seg = F.col("seg")
        for name, segs in self.masks.items():
            bit = F.when(
                seg.between(segs[0], segs[-1]), single_bit_mask(seg - segs[0])
            ).otherwise(0)
            aggs[name] = bit_or_of(bit)
        return aggs

    def n_seen(self) -> Column:
        """Count the distinct segments reported in a session."""
        return sum(map(F.bit_count, self.masks))

    def is_covered(self) -> Column:
        """Return a predicate for sessions with a report from every segment."""
        return self.n_seen() == len(self.segments)

    def sessions(self, reports: DataFrame, **extra_aggs: Aggregate) -> DataFrame:
        """Sessionize the section's reports into :attr:`session_schema` plus ``extra_aggs``."""
        section_reports = reports.filter(self.holds_report())
        return sessions(
            section_reports, TRACK_KEY, self.gap_s, **self.totals(), **extra_aggs
        )

    def traversals(self, all_sessions: DataFrame, *extra_cols: str) -> DataFrame:
        """Return sessions covering the section, in :data:`TRAVERSAL_SCHEMA` plus ``extra_cols``."""
        return all_sessions.filter(self.is_covered()).select(
            "time1", "time2", *TRACK_KEY, average_speed(self.mph_factor), *extra_cols
        )


CONTROLLED_SECTION = Section()


def average_speed(mph_factor: float = MPH_PER_METRE_PER_SECOND) -> Column:
    """Compute a session's unrounded ``avg_spd``: its position range divided by its duration."""
    distance = displacement_metres("min_pos", "max_pos")
    return mph(distance, seconds_between("time1", "time2"), mph_factor).alias("avg_spd")


def section_speeds(
    reports: DataFrame, section: Section = CONTROLLED_SECTION
) -> DataFrame:
    """Compute every traversal's average speed from positions and times, ignoring reported speeds.

    A zero-duration traversal yields Infinity, or NaN if its distance is also zero.
    """
    return section.traversals(section.sessions(reports))


def find_timed_traversals(
    reports: DataFrame, section: Section = CONTROLLED_SECTION
) -> DataFrame:
    """Return traversals with a positive duration, and therefore a finite speed."""
    return section_speeds(reports, section).filter(F.col("time2") > F.col("time1"))


def section_speed_fines(
    reports: DataFrame,
    section: Section = CONTROLLED_SECTION,
    limit_mph: int = SECTION_LIMIT_MPH,
) -> DataFrame:
    """Return positive-duration traversals whose average speed is strictly over the limit."""
    return find_timed_traversals(reports, section).filter(F.col("avg_spd") > limit_mph)


def build_section_sessions(
    reports: DataFrame, section: Section = CONTROLLED_SECTION
) -> DataFrame:
    """Return all sessions, complete or not, with time and position bounds and missing segments."""
    missing_segs = [
        F.when(F.bit_get(mask, F.lit(bit)) == 0, str(seg))
        for mask, segments in section.masks.items()
        for bit, seg in enumerate(segments)
    ]
    return (
        section.sessions(reports, n_reports=row_count())
        .withColumns(
            {
                "n_segments": section.n_seen(),
                "missing_segs": F.concat_ws(",", *missing_segs),
                "is_complete": section.is_covered(),
            }
        )
        .drop(*section.masks)
    )


def run_section_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the average speed of each traversal of segments 52 to 56 to avgspeedfines.csv."""
    speeds = section_speeds(read_reports(spark, data_dir))
    return write_report(
        speeds, resolve_output_folder(spark, output_dir), SECTION_REPORT
    )


def run_section_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fines for traversals of segments 52 to 56 that average more than 60 mph."""
    return section_speed_fines(read_reports(spark, data_dir))


def run_section_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each session in segments 52 to 56, showing why it is or is not a traversal."""
    return build_section_sessions(read_reports(spark, data_dir))
