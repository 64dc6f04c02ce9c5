"""Skew-aware window functions over each key's ordered rows.

Without hot keys, a :class:`Series` is a plain window partitioned by the keys. Otherwise hot keys
are split into overlapping slices (see :mod:`roadwatch.operators.slicing`), the window is
partitioned by key and slice, and aggregates are carried across slices in a small side table.
The results are the same either way. The task count scales with the row count, keeping each task's
sort bounded (see :mod:`roadwatch.operators.sizing`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadwatch.operators.sizing import bounded_checkpoint, repartition_if_needed
from roadwatch.operators.slicing import (
    IS_HOT,
    IS_OVERLAP,
    SLICE,
    SliceBoundaries,
    find_slice_boundaries,
    plan_slice_layout,
    with_slices,
)
from roadwatch.operators.totals import (
    POSITION,
    Aggregate,
    merge_agg_exprs,
    row_agg_exprs,
)
from roadwatch.sources.workspace import checkpoint_to_table

_TIE_BREAK = "_tie_break"
_SHARE = "_share"


@dataclass(frozen=True)
class Series:
    """Rows sorted within each non-null key, supporting lag and lead offsets of up to ``reach``.

    Building a series samples its input, so checkpoint any input that is expensive to compute.
    ``n_rows`` is the input row count estimated from that sample.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    is_sliced: bool
    n_rows: int

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 1
    ) -> Series:
        """Build a series of all rows. Tied rows sort arbitrarily and should be interchangeable."""
        n_rows, boundaries = plan_slice_layout(rows, keys, order, reach)
        if boundaries and boundaries.has_large_ties:
            # Splitting a large group of tied rows requires a stable unique ID for each row.
            rows = checkpoint_to_table(
                rows.withColumn(_TIE_BREAK, F.monotonically_increasing_id())
            )
            order = (*order, _TIE_BREAK)
            boundaries = find_slice_boundaries(rows, keys, order, reach)
        return (
            cls(rows, tuple(keys), tuple(order), reach, False, n_rows)
            ._sliced(boundaries)
            ._spread()
        )

    @classmethod
    def of_distinct(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        reach: int = 1,
        **aggs: Aggregate,
    ) -> Series:
        """Build a series with one row per distinct key and sort value, aggregating duplicates."""
        n_rows, boundaries = plan_slice_layout(rows, keys, order, reach)
        series = cls(rows, tuple(keys), tuple(order), reach, False, n_rows)._sliced(
            boundaries
        )
        if boundaries and boundaries.has_large_ties:
            return (
                series._folded_by_share(aggs)._spread()._folded(merge_agg_exprs(aggs))
            )
        # With few duplicates to pre-aggregate, the groupBy and the window can share one shuffle.
        repartitioned = replace(
            series, frame=series.frame.repartition(*series.partition)
        )
        return repartitioned._spread()._folded(row_agg_exprs(aggs))

    @property
    def partition(self) -> tuple[str, ...]:
        """The window partition columns. Each group is a key's consecutive rows that fit one task."""
        return (*self.keys, IS_HOT, SLICE) if self.is_sliced else self.keys

    @property
    def partitioned_rows(self) -> DataFrame:
        """The rows, with any added columns and the :attr:`partition` columns."""
        return self.frame.filter(~F.col(IS_OVERLAP)) if self.is_sliced else self.frame

    @property
    def rows(self) -> DataFrame:
        """The rows, with any added columns but without the internal slicing columns."""
        return self.partitioned_rows.drop(IS_HOT, IS_OVERLAP, SLICE, _TIE_BREAK)

    def with_columns(self, **columns: Column) -> Series:
        """Add columns computed independently for each row."""
        return replace(self, frame=self.frame.withColumns(columns))

    def with_previous(self, *names: str) -> Series:
        """Add ``prev_<name>`` from the previous row; null in a key's first row."""
        return self._with_shifted({f"prev_{name}": (name, 1) for name in names})

    def with_next(self, *names: str) -> Series:
        """Add ``next_<name>`` from the next row; null in a key's last row."""
        return self._with_shifted({f"next_{name}": (name, -1) for name in names})

    def with_history(self, *names: str) -> Series:
        """Add lag columns ``<name>_1`` to ``<name>_<reach>``; null where no such row exists."""
        offsets = range(1, self.reach + 1)
        return self._with_shifted(
            {f"{name}_{n}": (name, n) for name in names for n in offsets}
        )

    def running(self, **aggs: Aggregate) -> DataFrame:
        """Add running aggregates through the current row, and per-key ones as ``final_<name>``."""
        rows = self.partitioned_rows
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = rows.withColumns(
            _build_window_aggregates(aggs, running_window, self._window())
        )
        if self.is_sliced:
            df = self._carry_totals(df, aggs)
        return df.drop(IS_HOT, IS_OVERLAP, SLICE, _TIE_BREAK)

    def runs(
        self, continues: Column, among: Column | None = None, **aggs: Aggregate
    ) -> DataFrame:
        """Return one row per run of consecutive rows: the keys, 1-based ``run_no`` and aggregates.

        Only rows matching ``among`` are included. A row extends the current run if ``continues``
        is true, and starts a new run if it is false or null.
        """
        filtered_df = (
            self.partitioned_rows
            if among is None
            else self.partitioned_rows.filter(among)
        )
        new_run_flag = F.when(continues, 0).otherwise(1)
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        numbering_cols = {
            "run_no": F.sum(new_run_flag).over(running_window),
            POSITION: F.row_number().over(running_window),
        }
        partial_runs = filtered_df.withColumns(numbering_cols).groupBy(
            *self.partition, "run_no"
        )
        partial_runs = partial_runs.agg(*row_agg_exprs(aggs))
        return self._join_pieces(partial_runs, aggs) if self.is_sliced else partial_runs

    def _sliced(self, boundaries: SliceBoundaries | None) -> Series:
        if boundaries is None:
            return self
        sliced_df = with_slices(self.frame, self.keys, self.order, boundaries)
        return replace(self, frame=sliced_df, is_sliced=True)

    def _spread(self) -> Series:
        return replace(
            self, frame=repartition_if_needed(self.frame, self.n_rows, *self.partition)
        )

    def _folded(self, agg_exprs: Sequence[Column]) -> Series:
        group_cols = [
            *self.partition,
            *self.order,
            *([IS_OVERLAP] if self.is_sliced else []),
        ]
        if not agg_exprs:
            return replace(self, frame=self.frame.select(*group_cols).distinct())
        return replace(self, frame=self.frame.groupBy(*group_cols).agg(*agg_exprs))

    def _folded_by_share(self, aggs: Mapping[str, Aggregate]) -> Series:
        """Pre-aggregate per input partition, so no single task gets a large group of tied rows."""
        salted_df = self.frame.withColumn(_SHARE, F.spark_partition_id())
        salted_series = replace(self, frame=salted_df, keys=(*self.keys, _SHARE))
        return replace(
            self,
            frame=salted_series._spread()
            ._folded(row_agg_exprs(aggs))
            .frame.drop(_SHARE),
        )

    def _with_shifted(self, lag_specs: Mapping[str, tuple[str, int]]) -> Series:
        window = self._window()
        return self.with_columns(
            **{
                alias: F.lag(name, offset).over(window)
                for alias, (name, offset) in lag_specs.items()
            }
        )

    def _carry_totals(self, df: DataFrame, aggs: Mapping[str, Aggregate]) -> DataFrame:
        """Convert per-slice window aggregates into per-key window aggregates."""
        per_slice = self.partitioned_rows.filter(IS_HOT).groupBy(*self.keys, SLICE)
        preceding_window = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        partial_aggs = {
            name: agg._replace(value=F.col(name)) for name, agg in aggs.items()
        }
        carry_cols = _build_window_aggregates(
            partial_aggs, preceding_window, self._slices()
        )
        carry_df = per_slice.agg(*row_agg_exprs(aggs)).select(
            *self.keys,
            SLICE,
            F.struct(*(value.alias(name) for name, value in carry_cols.items())).alias(
                "_carry"
            ),
        )
        merged_cols = {}
        for name, agg in aggs.items():
            merged_cols[name] = agg.add(F.col(f"_carry.{name}"), F.col(name))
            merged_cols[f"final_{name}"] = F.coalesce(
                f"_carry.final_{name}", f"final_{name}"
            )
        joined_df = df.join(F.broadcast(carry_df), [*self.keys, SLICE], "left")
        return joined_df.withColumns(merged_cols).drop("_carry")

    def _join_pieces(
        self, partial_runs: DataFrame, aggs: Mapping[str, Aggregate]
    ) -> DataFrame:
        """Renumber runs consecutively across slices and merge those that span slice boundaries.

        When a slice starts mid-run, its leading rows have local run number 0, so adding the
        slice's offset gives them the number of the run they continue.
        """
        partial_runs = bounded_checkpoint(partial_runs)
        hot_key_runs = partial_runs.filter(IS_HOT)
        offsets = (
            hot_key_runs.groupBy(*self.keys, SLICE)
            .agg(F.max("run_no").alias("_n_runs"))
            .withColumn(
                "_n_before", F.sum("_n_runs").over(self._slices()) - F.col("_n_runs")
            )
        )
        merged_runs = (
            hot_key_runs.join(F.broadcast(offsets), [*self.keys, SLICE])
            .withColumns(
                {"run_no": F.col("_n_before") + F.col("run_no"), POSITION: F.col(SLICE)}
            )
            .groupBy(*self.keys, "run_no")
            .agg(*merge_agg_exprs(aggs))
        )
        return (
            partial_runs.filter(~F.col(IS_HOT))
            .drop(IS_HOT, SLICE)
            .unionByName(merged_runs)
        )

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        """Return a window over one row per slice, so at most about ``MAX_SLICES`` rows."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)


def _build_window_aggregates(
    aggs: Mapping[str, Aggregate], running_window: WindowSpec, base_window: WindowSpec
) -> dict[str, Column]:
    full_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        f"{prefix}{name}": agg.combine(agg.value).over(window)
        for name, agg in aggs.items()
        for prefix, window in (("", running_window), ("final_", full_window))
    }
