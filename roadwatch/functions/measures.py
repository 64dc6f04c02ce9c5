"""Column expressions for time, position and speed calculations.

Report fields are not range-checked, so these expressions widen their operands first: a single
corrupt timestamp or position must not fail a job with an overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import REGULAR_STEP_S

MPH_PER_METRE_PER_SECOND = 2.23694
SECONDS_PER_HOUR = 3600

# Sentinel outside the 32-bit range, so it cannot collide with a reported direction.
_WILDCARD_DIRECTION = 2**32


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def wide(value: Column | str) -> Column:
    """Cast a 32-bit value to long to avoid arithmetic overflow."""
    return as_column(value).cast("long")


def floor_div(value: Column | str, width: int) -> Column:
    """Floor-divide a time or segment by ``width`` to get its bucket index. Handles negatives."""
    return F.floor(as_column(value) / width)


def round_down(value: Column | str, width: int) -> Column:
    """Round a time or segment down to the nearest multiple of ``width``."""
    return floor_div(value, width) * width


def hour_no(time_s: Column | str) -> Column:
    """Return the hour index of a timestamp on the feed's clock."""
    return floor_div(time_s, SECONDS_PER_HOUR).cast("int")


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Return the signed difference ``later - earlier`` in seconds."""
    return wide(later) - wide(earlier)


def seconds_since_previous_report() -> Column:
    """Return the seconds elapsed since the previous report (``prev_time_s``)."""
    return seconds_between("prev_time_s", "time_s")


def is_regular_interval() -> Column:
    """Check whether the gap since the previous report matches the regular reporting interval."""
    return seconds_since_previous_report().between(*REGULAR_STEP_S)


def displacement_metres(start: Column | str, end: Column | str) -> Column:
    """Return the signed displacement ``end - start`` as a double, which avoids overflow."""
    start, end = as_column(start), as_column(end)
    exact_diff = F.try_subtract(end, start).cast("double")
    return F.coalesce(exact_diff, end.cast("double") - start.cast("double"))


def distance_metres(start: Column | str, end: Column | str) -> Column:
    """Return the absolute distance in integer metres, or null on null input or 64-bit overflow."""
    start, end = as_column(start), as_column(end)
    return F.when(start > end, F.try_subtract(start, end)).otherwise(
        F.try_subtract(end, start)
    )


def direction_sign(direction: Column | str = "dir") -> Column:
    """Return 1 if positions and segments increase with travel, -1 if they decrease, else null."""
    direction = as_column(direction)
    return F.when(direction == 0, 1).when(direction == 1, -1)


def direction_join_key(direction: str) -> Column:
    """Build a join key for a nullable direction, where null is a wildcard for all directions."""
    return F.coalesce(wide(direction), F.lit(_WILDCARD_DIRECTION))


def matching_direction_keys() -> Column:
    """Return the exact and wildcard :func:`direction_join_key` values that match a report."""
    return F.array(wide("dir"), F.lit(_WILDCARD_DIRECTION))


def is_stationary() -> Column:
    """Check whether the reported speed is zero."""
    return F.col("spd") == 0


def is_moving() -> Column:
    """Check whether the reported speed is positive."""
    return F.col("spd") > 0


def mph(
    distance: Column, seconds: Column, factor: float = MPH_PER_METRE_PER_SECOND
) -> Column:
    """Compute speed in mph. A zero duration gives Infinity, or NaN if the distance is also zero."""
    return F.when(seconds == 0, distance * float("inf")).otherwise(
        distance / seconds * factor
    )


def truncated_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean of integer speeds, truncated towards zero."""
    divisor = F.nullif(as_column(count), F.lit(0))
    return F.call_function("div", as_column(total), divisor).cast("int")


def single_bit_mask(index: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``index`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), index)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of a group's rows matching a condition."""
    return F.avg(condition.cast("double"))
