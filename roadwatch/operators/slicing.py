"""Order-preserving salting: split the rows of a hot key into contiguous slices.

Many units share their factory-default vehicle id, so one key can hold a large part of the
archive. A random salt would fix the skew but lose the ordering that the detectors depend on.
Instead, a small sample identifies the hot keys and their range boundaries in the sort order, and
each of their rows is salted with the index of its range. The sample only affects load balancing;
every row is kept and no result depends on it.

Adjacent slices *overlap*, so that each row's neighbours are in the same slice. An overlap extends
N sampled values past the boundary, which guarantees that it covers at least N actual values.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.sources.workspace import cached, checkpoint_to_table

SLICE = "_slice"
IS_HOT = "_is_hot"
IS_OVERLAP = "_is_margin"

SLICE_ROWS_SETTING = "spark.roadwatch.sliceRows"
DEFAULT_SLICE_ROWS = 50_000

# Approximate cap on the slice count; past it, slices get larger instead. This limits the boundaries
# and any per-slice table to a few megabytes regardless of input size, so they can be broadcast.
MAX_SLICES = 50_000
_SAMPLES_PER_SLICE = 40
_HOT_KEY_THRESHOLD_SLICES = 2


class SliceBoundaries(NamedTuple):
    """Slice boundaries for the hot keys, with an overlap of ``reach`` values.

    ``per_key`` holds each key and its ascending boundaries in ``_cuts``. ``longest`` is the maximum
    number of boundaries per key. ``has_large_ties`` is true if more rows share one sort value than
    fit in a slice, so no boundary can split them.
    """

    per_key: DataFrame
    reach: int
    longest: int
    has_large_ties: bool


class SliceLayout(NamedTuple):
    """The estimated row count and the slice boundaries of the hot keys, if there are any."""

    n_rows: int
    cuts: SliceBoundaries | None


def sample_for_planning(rows: DataFrame) -> tuple[DataFrame, int]:
    """Return a planning sample and its *stride*, the number of sampled rows per slice."""
    slice_rows = _get_slice_rows(rows)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    return rows.sample(stride / slice_rows, seed=1), stride


def estimate_row_count(sample: DataFrame, stride: int) -> int:
    """Estimate the source row count from the output of :func:`sample_for_planning`."""
    return round(sample.count() / stride * _get_slice_rows(sample))


def _get_slice_rows(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def find_hot_keys(sample: DataFrame, keys: Sequence[str], stride: int) -> DataFrame:
    """Return the keys estimated to fill more than two slices, with the estimate as ``_n_slices``."""
    return _estimate_key_sizes(sample, keys, stride).filter(
        F.col("_n_slices") > _HOT_KEY_THRESHOLD_SLICES
    )


def _estimate_key_sizes(
    sample: DataFrame, keys: Sequence[str], stride: int
) -> DataFrame:
    return sample.groupBy(*keys).agg((F.count("*") / stride).alias("_n_slices"))


def slice_growth_factor(hot: DataFrame) -> float:
    """Return the slice size multiplier needed to fit the hot keys within :data:`MAX_SLICES`."""
    return max(1.0, (hot.agg(F.sum("_n_slices")).first()[0] or 0) / MAX_SLICES)


def find_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> SliceBoundaries | None:
    """Return slice boundaries for the hot keys, or None if there are none."""
    return plan_slice_layout(rows, keys, order, reach).cuts


def plan_slice_layout(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int
) -> SliceLayout:
    """Estimate the row count and choose slice boundaries for the hot keys from a single sample."""
    sample, stride = sample_for_planning(
        rows.select(*keys, F.struct(*order).alias("_value"))
    )
    with cached(sample):
        key_sizes = _estimate_key_sizes(sample, keys, stride)
        n_slices, max_key_slices = key_sizes.agg(
            F.sum("_n_slices"), F.max("_n_slices")
        ).first()
        n_rows = round((n_slices or 0) * _get_slice_rows(rows))
        if (max_key_slices or 0) <= _HOT_KEY_THRESHOLD_SLICES:
            return SliceLayout(n_rows, None)
        hot = find_hot_keys(sample, keys, stride)
        hot_sample = sample.sample(1 / slice_growth_factor(hot), seed=2).join(
            hot, list(keys), "left_semi"
        )
        per_key = checkpoint_to_table(
            _compute_even_boundaries(hot_sample, keys, stride, reach)
        )
    max_boundaries, has_large_ties = per_key.agg(
        F.max(F.size("_cuts")), F.max("_n_tied") > stride
    ).first()
    boundaries = (
        SliceBoundaries(per_key.drop("_n_tied"), reach, max_boundaries, has_large_ties)
        if max_boundaries
        else None
    )
    return SliceLayout(n_rows, boundaries)


def _compute_even_boundaries(
    sample: DataFrame, keys: Sequence[str], stride: int, reach: int
) -> DataFrame:
    """Place a boundary at every ``stride``-th sampled row. A null overlap limit means unbounded."""
    window = Window.partitionBy(*keys).orderBy("_value")
    boundary = F.struct(
        F.col("_value").alias("first"),
        F.lag("_value", reach).over(window).alias("margin_from"),
        F.lead("_value", reach - 1).over(window).alias("margin_to"),
    )
    is_boundary = F.sum("count").over(window) % stride < F.col("count")
    return (
        sample.groupBy(*keys, "_value")
        .count()
        .withColumns({"_cut": boundary, "_is_cut": is_boundary})
        .filter("_is_cut")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_cut")).alias("_cuts"),
            F.max("count").alias("_n_tied"),
        )
    )


def with_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    boundaries: SliceBoundaries,
) -> DataFrame:
    """Assign rows to slices, adding :data:`IS_HOT` and :data:`SLICE`.

    Each row is also replicated to every slice whose overlap covers it. These copies are flagged
    with :data:`IS_OVERLAP`.
    """
    sort_key = F.struct(*order)
    own_slice = F.col("_own_slice")

    def get_boundary(slice_index: Column) -> Column:
        return F.get("_cuts", slice_index - 1)

    sliced = rows.join(F.broadcast(boundaries.per_key), list(keys), "left")
    sliced = sliced.withColumns({IS_HOT: F.isnotnull("_cuts"), "_own_slice": F.lit(0)})
    # Binary search for the last boundary <= the sort key, unrolled so that it stays in codegen.
    for bit in reversed(range(boundaries.longest.bit_length())):
        candidate = own_slice + (1 << bit)
        is_reached = get_boundary(candidate)["first"] <= sort_key
        sliced = sliced.withColumn(
            "_own_slice", F.when(is_reached, candidate).otherwise(own_slice)
        )

    def flag_overlap(boundary: Column, is_in_overlap: Column) -> Column:
        return F.coalesce(is_in_overlap, boundary.isNotNull()).cast("int")

    preceding = [get_boundary(own_slice - offset) for offset in range(boundaries.reach)]
    following = [
        get_boundary(own_slice + offset + 1) for offset in range(boundaries.reach)
    ]
    first_slice = own_slice - sum(
        flag_overlap(b, sort_key <= b["margin_to"]) for b in preceding
    )
    last_slice = own_slice + sum(
        flag_overlap(b, sort_key >= b["margin_from"]) for b in following
    )
    return (
        sliced.withColumn(SLICE, F.explode(F.sequence(first_slice, last_slice)))
        .withColumn(IS_OVERLAP, F.col(SLICE) != own_slice)
        .drop("_cuts", "_own_slice")
    )
