"""Repair of tracks from faulty units, applied before the detectors run.

Timestamps, speeds and positions are cross-checked: a step's distance should match its mean speed
times its duration. The normal noise level is estimated from the reports themselves, and a value is
replaced only if it is a clear outlier and the other two measurements explain it. Steps must also
match a single unit's reporting interval, so interleaved reports of a shared id are left unchanged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.measures import (
    MPH_PER_METRE_PER_SECOND,
    floor_div,
    is_regular_interval,
    displacement_metres,
    seconds_between,
    direction_sign,
    wide,
)
from roadwatch.operators.joins import lookup_join
from roadwatch.operators.series import Series
from roadwatch.operators.totals import min_of, sum_of
from roadwatch.plans.quality.units import compute_bias_from_steps
from roadwatch.schema import (
    FIELDS,
    MAX_REPORT_GAP_S,
    PLAUSIBLE_MPH,
    REGULAR_STEP_S,
    SEGMENT_M,
    TRACK_KEY,
    USUAL_STEP_S,
)
from roadwatch.sources.tables import read_reports
from roadwatch.sources.workspace import checkpoint_to_table

_DAY_S = 86_400
# Fault threshold as a multiple of the median deviation: about eight standard deviations.
_FAULT_FACTOR = 12
_MIN_TOLERANCE_M = 30
_MIN_BIAS = 0.03
# A ratio beyond this factor indicates bad positions rather than speedometer bias.
_MAX_BIAS_FACTOR = 1.5
_REPAIRABLE_COLUMNS = ("time_s", "spd", "pos", "seg")
_MOTION_COLUMNS = ("time_s", "pos", "spd")


class UnitNoise(NamedTuple):
    """Baseline noise: the typical arrival delay and the tolerated distance error per step."""

    delay_s: int
    tolerance_m: float


class _Step(NamedTuple):
    """A pair of reports in a track, each identified by its column prefix."""

    start: str
    end: str

    def seconds(self) -> Column:
        return seconds_between(f"{self.start}time_s", f"{self.end}time_s")

    def keeps_beat(self) -> Column:
        return self.seconds().between(min(REGULAR_STEP_S), MAX_REPORT_GAP_S)

    def pace(self) -> Column:
        """Return the mean of the two reported speeds, in metres per second."""
        return (
            (wide(f"{self.start}spd") + F.col(f"{self.end}spd"))
            / 2
            / MPH_PER_METRE_PER_SECOND
        )

    def advance_m(self) -> Column:
        return (
            displacement_metres(f"{self.start}pos", f"{self.end}pos") * direction_sign()
        )

    def expected_m(self) -> Column:
        return self.pace() * self.seconds()

    def miss_m(self) -> Column:
        return F.abs(self.advance_m() - self.expected_m())


_BEFORE = _Step("prev_", "")
_AFTER = _Step("", "next_")
_ACROSS = _Step("prev_", "next_")


def repair_tracks(reports: DataFrame) -> DataFrame:
    """Deduplicate and repair reports, listing the changed columns in ``repaired``.

    Corrects clocks that are stuck or whole days ahead, implausible or biased speeds, positions
    that jump or are stuck, and segments inconsistent with the position.
    """
    order_by = ["time_s", "along", "pos", "spd", "lane", "seg"]
    directed_pos = F.when(F.col("dir") == 1, F.bitwise_not("pos")).otherwise(
        F.col("pos")
    )
    deduplicated = Series.of_distinct(
        reports.withColumn("along", directed_pos),
        TRACK_KEY,
        order_by,
        report_id=min_of("report_id"),
        received_s=min_of("received_s"),
    )
    with_neighbours = deduplicated.with_previous(*_MOTION_COLUMNS).with_next(
        "received_s"
    )
    steps = checkpoint_to_table(with_neighbours.rows.drop("along"))
    noise = estimate_noise(steps)
    time_corrected = _repair_timestamps(
        _preserve_reported_values(steps, "time_s", "spd"), noise
    )
    time_corrected = time_corrected.select(
        "report_id", *FIELDS, "reported_time_s", "reported_spd"
    )
    repaired = _repair_positions(_correct_speed_bias(time_corrected, steps), noise)
    changed_columns = [
        F.when(F.col(name) != F.col(f"reported_{name}"), name)
        for name in _REPAIRABLE_COLUMNS
    ]
    return repaired.select(
        "report_id", *FIELDS, F.concat_ws(",", *changed_columns).alias("repaired")
    )


def estimate_noise(steps: DataFrame) -> UnitNoise:
    """Estimate the baseline noise using medians, which are robust to faulty reports."""
    is_valid_sample = is_regular_interval() & (F.col("spd") > 0)
    median_delay_s, median_error_m = steps.agg(
        F.percentile_approx(seconds_between("time_s", "received_s"), 0.5),
        F.round(F.percentile_approx(F.when(is_valid_sample, _BEFORE.miss_m()), 0.5)),
    ).first()
    return UnitNoise(
        median_delay_s or 0,
        max(_MIN_TOLERANCE_M, _FAULT_FACTOR * (median_error_m or 0)),
    )


def _preserve_reported_values(reports: DataFrame, *columns: str) -> DataFrame:
    """Copy each column to ``reported_<name>`` before it is repaired."""
    return reports.withColumns({f"reported_{name}": F.col(name) for name in columns})


def _repair_timestamps(steps: DataFrame, noise: UnitNoise) -> DataFrame:
    """Shift back timestamps that are days ahead, and estimate stuck ones from the arrival time."""
    delay_s = seconds_between("time_s", "received_s")
    step_m = _BEFORE.pace() * USUAL_STEP_S
    # Rounding is slow, so only count steps where the timestamp did not advance.
    n_steps = F.round(
        F.when(_BEFORE.seconds() == 0, F.try_divide(_BEFORE.advance_m(), step_m))
    )
    is_stuck = (
        (delay_s >= min(REGULAR_STEP_S))
        & n_steps.between(1, MAX_REPORT_GAP_S // USUAL_STEP_S)
        & (F.abs(_BEFORE.advance_m() - n_steps * step_m) <= noise.tolerance_m)
    )
    # Even a late-arriving report was sent at least one interval before the next one arrived.
    arrival_s = F.least(wide("received_s"), wide("next_received_s") - USUAL_STEP_S)
    corrected_time_s = F.when(
        is_stuck, F.greatest(wide("time_s"), arrival_s - noise.delay_s)
    ).when(
        delay_s < -_DAY_S // 2, F.col("time_s") + floor_div(delay_s, _DAY_S) * _DAY_S
    )
    return steps.withColumn(
        "time_s", F.coalesce(corrected_time_s.try_cast("int"), "time_s")
    )


def _correct_speed_bias(reports: DataFrame, steps: DataFrame) -> DataFrame:
    """Rescale the speeds of vehicles whose speedometer bias is an outlier."""
    ratios = checkpoint_to_table(compute_bias_from_steps(steps))
    bias = F.abs(F.col("median_ratio") - 1)
    median_bias = ratios.agg(F.percentile_approx(F.round(bias, 3), 0.5)).first()[0] or 0
    biased_vehicles = ratios.filter(
        bias > max(_MIN_BIAS, _FAULT_FACTOR * median_bias)
    ).filter(F.col("median_ratio").between(1 / _MAX_BIAS_FACTOR, _MAX_BIAS_FACTOR))
    corrected_spd = F.when(
        _is_plausible("spd"), F.round(F.col("spd") / F.col("median_ratio"))
    )
    return (
        lookup_join(
            reports, biased_vehicles.select("vid", "median_ratio"), ["vid"], "left"
        )
        .withColumn("spd", F.coalesce(corrected_spd.cast("int"), "spd"))
        .drop("median_ratio")
    )


def _is_plausible(speed_column: str) -> Column:
    return F.col(speed_column).between(*PLAUSIBLE_MPH)


def _repair_positions(reports: DataFrame, noise: UnitNoise) -> DataFrame:
    """Repair position jumps and stuck positions by dead reckoning, then recompute segments."""
    classified = checkpoint_to_table(_classify_positions(reports, noise))
    stuck = Series.of(classified.filter("is_stuck"), [*TRACK_KEY, "pos"], ["time_s"])
    not_stuck = classified.filter(~F.col("is_stuck"))
    combined = not_stuck.union(
        stuck.running(driven_m=sum_of("driven_m")).select(*not_stuck.columns)
    )
    estimated_pos = _extrapolate_position(F.col("driven_m"))
    trusted_pos = F.coalesce(estimated_pos, F.when(F.col("is_trusted"), F.col("pos")))
    return _preserve_reported_values(combined, "pos", "seg").withColumns(
        {
            "pos": F.coalesce(estimated_pos, "pos"),
            "seg": F.coalesce(_position_to_segment(trusted_pos), "seg"),
        }
    )


def _classify_positions(reports: DataFrame, noise: UnitNoise) -> DataFrame:
    """Add ``is_stuck`` and ``is_trusted`` position flags, and replace implausible speeds.

    For stuck positions and jumps, ``driven_m`` is the estimated distance from ``prev_pos``.
    """
    tracks = Series.of(reports, TRACK_KEY, ["time_s", "report_id"])
    steps = tracks.with_previous(*_MOTION_COLUMNS).with_next(*_MOTION_COLUMNS)
    measures = {
        "before_m": _BEFORE.expected_m(),
        "after_m": _AFTER.expected_m(),
        "miss_m": F.least(_BEFORE.miss_m(), _AFTER.miss_m()),
    }
    before_m, after_m, error_m = map(F.col, measures)
    is_valid_step = (
        _BEFORE.keeps_beat() & _is_plausible("spd") & _is_plausible("prev_spd")
    )
    is_stuck = (
        is_valid_step
        & (F.least("prev_spd", "spd") > 0)
        & (before_m > noise.tolerance_m)
    )
    is_stuck = F.coalesce(is_stuck & (_BEFORE.advance_m() == 0), F.lit(False))
    # The expected position must be confirmed by the next report or by this report's own segment.
    next_agrees = (
        F.abs(_ACROSS.advance_m() - before_m - after_m) <= 2 * noise.tolerance_m
    )
    seg = F.col("seg")
    seg_agrees = (seg == _position_to_segment(_extrapolate_position(before_m))) & (
        seg != _position_to_segment("pos")
    )
    is_confirmed = (_AFTER.keeps_beat() & next_agrees) | seg_agrees
    is_jump = is_valid_step & (error_m > 4 * noise.tolerance_m) & is_confirmed
    candidate_speeds = [
        F.when(_is_plausible(name), F.col(name))
        for name in ("spd", "prev_spd", "next_spd")
    ]
    classified = steps.with_columns(**measures).with_columns(
        is_stuck=is_stuck,
        is_moved=is_stuck | is_jump,
        spd=F.coalesce(*candidate_speeds, "spd"),
    )
    return classified.rows.select(
        *reports.columns,
        "is_stuck",
        (error_m <= noise.tolerance_m).alias("is_trusted"),
        F.when(F.col("is_moved"), before_m).alias("driven_m"),
        F.when(F.col("is_moved"), F.col("prev_pos")).alias("prev_pos"),
    )


def _extrapolate_position(distance_m: Column) -> Column:
    return F.try_add(
        "prev_pos", F.round(distance_m * direction_sign()).try_cast("long")
    )


def _position_to_segment(pos: Column | str) -> Column:
    return floor_div(pos, SEGMENT_M).try_cast("int")


def run_track_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the timestamps, speeds and positions reported by faulty units."""
    return repair_tracks(read_reports(spark, data_dir))
