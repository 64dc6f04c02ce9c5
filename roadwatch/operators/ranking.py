"""Top-N rows and exact percentiles per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.operators.series import Series
from roadwatch.operators.sizing import bounded_checkpoint
from roadwatch.operators.totals import sum_of


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the row number limit before the shuffle, so even the largest group
    shuffles only ``n`` rows per task.
    """
    rank_no = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n)


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *agg_exprs: Column
) -> DataFrame:
    """Return one row per group and distinct value, for computing exact percentiles.

    ``n_equal`` is the row count for the value, ``n_up_to`` the inclusive cumulative count, and
    ``n_all`` the group total. Any ``agg_exprs`` are computed over the rows with that value.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_equal"), *agg_exprs)
    series = Series.of(bounded_checkpoint(counts), keys, [value_col])
    return series.running(n_up_to=sum_of("n_equal")).withColumnRenamed(
        "final_n_up_to", "n_all"
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(percent * n / 100)."""
    return F.min(
        F.when(F.col("n_up_to") * 100 >= F.col("n_all") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate a cumulative histogram to its middle value, or the mean of the middle two."""
    upper_median = F.min(
        F.when(F.col("n_up_to") * 2 > F.col("n_all"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper_median) / 2
