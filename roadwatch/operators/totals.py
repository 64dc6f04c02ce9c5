"""Mergeable aggregates for two-phase aggregation.

Operators that split a large group use them to compute partial results and then merge them.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.functions.measures import as_column

# Ordering column for rows or partial results, supplied by operators for first_of and last_of.
POSITION = "_position"


class Aggregate(NamedTuple):
    """A per-row expression, its aggregate function, and an optional pairwise equivalent."""

    value: Column
    combine: Callable[[Column], Column]
    add: Callable[[Column, Column], Column] | None = None


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.coalesce(one + other, one, other)


def sum_of(value: Column | str) -> Aggregate:
    """Sum the non-null values; the result is null on overflow."""
    return Aggregate(as_column(value), F.try_sum, _null_safe_add)


def row_count() -> Aggregate:
    """Count the rows."""
    return Aggregate(F.lit(1), F.sum, _null_safe_add)


def min_of(value: Column | str) -> Aggregate:
    """Take the minimum non-null value."""
    return Aggregate(as_column(value), F.min, F.least)


def max_of(value: Column | str) -> Aggregate:
    """Take the maximum non-null value."""
    return Aggregate(as_column(value), F.max, F.greatest)


def bit_or_of(value: Column | str) -> Aggregate:
    """Combine bit masks with a bitwise OR."""
    return Aggregate(as_column(value), F.bit_or)


def first_of(value: Column | str) -> Aggregate:
    """Take the value from the first row of a run."""
    return Aggregate(as_column(value), lambda values: F.min_by(values, POSITION))


def last_of(value: Column | str) -> Aggregate:
    """Take the value from the last row of a run."""
    return Aggregate(as_column(value), lambda values: F.max_by(values, POSITION))


def row_agg_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    """Build the expressions that compute the named aggregates from input rows."""
    return [agg.combine(agg.value).alias(name) for name, agg in aggregates.items()]


def merge_agg_exprs(aggregates: Mapping[str, Aggregate]) -> list[Column]:
    """Build the expressions that merge partial results of the named aggregates."""
    return [agg.combine(F.col(name)).alias(name) for name, agg in aggregates.items()]
