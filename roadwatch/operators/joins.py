"""Equi, as-of and range joins that avoid skewed tasks and Cartesian products on hot keys."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.measures import wide
from roadwatch.operators.series import Series
from roadwatch.operators.sizing import repartition_if_needed
from roadwatch.operators.slicing import (
    estimate_row_count,
    find_hot_keys,
    slice_growth_factor,
    sample_for_planning,
)
from roadwatch.operators.totals import max_of
from roadwatch.session import get_shuffle_partitions
from roadwatch.sources.workspace import cached, checkpoint_to_table

BROADCAST_ROWS_SETTING = "spark.roadwatch.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Each grid level of an interval join has cells 16 times as wide as the previous level.
_GRID_BITS = 4
_COARSEST_GRID = 32

DENSE_CELL_ROWS = 256

# Number of per-second Bloom filters and 64-bit words per filter: 2 MB in total.
_BLOOM_FILTER_SECONDS = 2**14
_BLOOM_FILTER_WORDS = 16


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow lookup table (inner, left, semi or anti).

    The road and vehicle tables grow with the archive, so the lookup table is counted first and
    broadcast only if it is small; checkpoint it if it is expensive to compute. Large tables fall
    back to :func:`salted_join`.
    """
    return prepare_lookup_join(df, lookup_df.count(), keys, how)(lookup_df)


def prepare_lookup_join(
    df: DataFrame, max_lookup_rows: int, keys: Sequence[str], how: str = "inner"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`lookup_join` of ``df`` to tables of up to ``max_lookup_rows`` rows.

    This lets a loop detect hot keys once and avoid counting the lookup table on every iteration.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    if max_lookup_rows <= broadcast_threshold:
        return lambda lookup_df: df.join(F.broadcast(lookup_df), list(keys), how)
    return _prepare_salted_join(df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size (inner, left, semi or anti).

    Rows with a hot key are salted by partition ID, and the matching lookup rows are replicated for
    each salt. The lookup table is repartitioned into enough partitions for ``df``, which is
    shuffled to match unless Spark can broadcast the table after all.
    """
    return _prepare_salted_join(df, keys, how)(lookup_df)


def _prepare_salted_join(
    df: DataFrame, keys: Sequence[str], how: str
) -> Callable[[DataFrame], DataFrame]:
    sample, stride = sample_for_planning(df.select(*keys))
    with cached(sample):
        n_rows = estimate_row_count(sample, stride)
        hot_keys = checkpoint_to_table(find_hot_keys(sample, keys, stride))

    def repartition_and_join(
        left_df: DataFrame, lookup_df: DataFrame, *join_keys: str
    ) -> DataFrame:
        return left_df.join(
            repartition_if_needed(lookup_df, n_rows, *join_keys), list(join_keys), how
        )

    if hot_keys.isEmpty():
        return lambda lookup_df: repartition_and_join(df, lookup_df, *keys)
    # Compare keys as structs for null-safe matching, since nulls may be the most frequent values.
    key_struct = F.struct(
        *(F.col(name).try_cast(df.schema[name].dataType).alias(name) for name in keys)
    )
    n_salts = F.ceil(F.col("_n_slices") / slice_growth_factor(hot_keys)).cast("int")
    salt_counts = hot_keys.filter(n_salts > 1).select(
        key_struct.alias("_hot_key"), n_salts.alias("_n_salts")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            F.broadcast(salt_counts), key_struct == F.col("_hot_key"), "left"
        )
        with_salt_counts = joined_df.withColumn(
            "_n_salts", F.coalesce("_n_salts", F.lit(1))
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    salted_df = add_salt(df, F.spark_partition_id() % F.col("_n_salts"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
    return lambda lookup_df: repartition_and_join(
        salted_df, add_salt(lookup_df, all_salts), *keys, "_salt"
    ).drop("_salt")


def semi_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other_df``, using :func:`lookup_join`."""
    return lookup_join(
        df, checkpoint_to_table(other_df.select(*keys).distinct()), keys, "left_semi"
    )


def anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``other_df``, using :func:`lookup_join`."""
    return lookup_join(
        df, checkpoint_to_table(other_df.select(*keys).distinct()), keys, "left_anti"
    )


def bloom_prefilter(
    df: DataFrame, other_df: DataFrame, *keys: str, at: str
) -> DataFrame:
    """Filter ``df`` to the keys in ``other_df``, allowing false positives, without shuffling it.

    ``at`` names the time column of the key. Each second has its own small Bloom filter, so false
    positives are rare in seconds where ``other_df`` is sparse, however dense it is elsewhere.
    The key columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    filter_index = F.pmod(at, F.lit(_BLOOM_FILTER_SECONDS))
    word_index = filter_index * _BLOOM_FILTER_WORDS + F.pmod(
        F.shiftright(key_hash, 12), F.lit(_BLOOM_FILTER_WORDS)
    )
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    filter_words = other_df.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(filter_words), might_contain, "left_semi")


def as_of_join(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Add to each event the columns of the version effective at ``at``, or nulls if there is none.

    The effective version has the same key and the greatest ``since <= at``. Ties are broken by the
    greatest of the remaining version columns, compared left to right. Events and versions are
    sorted together and the version is forward-filled, so no event-version pairs are generated.
    """
    version_cols = [
        since,
        *(name for name in versions.columns if name not in (*keys, since)),
    ]
    changes = versions.select(
        *keys,
        F.col(since).alias("_at"),
        F.lit(False).alias("_is_event"),
        F.struct(*version_cols).alias("_version"),
    )
    timeline = events.withColumns(
        {"_at": F.col(at), "_is_event": F.lit(True)}
    ).unionByName(changes, allowMissingColumns=True)
    series = Series.of(timeline, keys, ["_at", "_is_event"])
    filled_df = series.running(_version=max_of("_version"))
    return filled_df.filter("_is_event").select(*events.columns, "_version.*")


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    bound_cols: tuple[str, str],
    cell_bits: int = 8,
) -> DataFrame:
    """Inner join points to the intervals with the same key that contain them, bounds inclusive.

    Runs as an equi-join on grid cells over time or segment values. The finest grid has cells
    ``2 ** cell_bits`` wide, and each interval is assigned to the finest grid where it covers at
    most 17 cells, so neither an unbounded interval nor a hot key causes a row explosion. Each point
    is looked up on every grid in use.
    """
    start, end = map(wide, bound_cols)
    candidate_grids = [
        F.when(F.shiftright(end - start, bits + _GRID_BITS) == 0, bits)
        for bits in range(cell_bits, _COARSEST_GRID, _GRID_BITS)
    ]
    grid = F.coalesce(*candidate_grids, F.lit(_COARSEST_GRID))
    gridded_intervals = checkpoint_to_table(
        intervals.filter(start <= end).withColumn("_grid", grid)
    )
    grids = sorted(gridded_intervals.agg(F.collect_set("_grid")).first()[0]) or [
        cell_bits
    ]

    def to_cell(value: Column) -> Column:
        return F.call_function("shiftright", value, F.col("_grid"))

    interval_cells = gridded_intervals.withColumn(
        "_cell", F.explode(F.sequence(to_cell(start), to_cell(end)))
    )
    gridded_points = points.withColumn("_grid", F.explode(F.lit(grids)))
    point_cells = gridded_points.withColumn("_cell", to_cell(wide(at)))
    candidates = lookup_join(point_cells, interval_cells, [*keys, "_grid", "_cell"])
    return candidates.filter(F.col(at).between(start, end)).drop("_grid", "_cell")


def proximity_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, int],
) -> DataFrame:
    """Join rows with the same key whose integer columns differ by at most their ``tolerances``.

    Returns the keys, plus each side's remaining columns in the structs ``a`` and ``b``. Runs as an
    equi-join on a grid just coarse enough that a row's tolerance range covers at most two cells per
    dimension. The pair count is quadratic in a cell's rows, so the right side of each dense cell is
    salted across multiple tasks.
    """

    def pack_columns(df: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in keys]
        return df.select(*keys, F.struct(*value_cols).alias(struct_name))

    left, right = pack_columns(left, "a"), pack_columns(right, "b")
    cell_cols, is_close = [], F.lit(True)
    for name, tolerance in tolerances.items():
        bits, a, b = (2 * tolerance).bit_length(), wide(f"a.{name}"), wide(f"b.{name}")
        bounds = (
            F.coalesce(F.try_add(a, F.lit(offset)), a)
            for offset in (-tolerance, tolerance)
        )
        covered_cells = F.sequence(*(F.shiftright(bound, bits) for bound in bounds))
        cell_cols.append(f"_{name}_cell")
        left = left.withColumn(cell_cols[-1], F.explode(covered_cells))
        right = right.withColumn(cell_cols[-1], F.shiftright(b, bits))
        is_close &= F.try_subtract(a, b).between(-tolerance, tolerance)

    join_keys = [*keys, *cell_cols]
    salt_counts = right.groupBy(*join_keys).agg(
        F.ceil(F.count("*") / DENSE_CELL_ROWS).alias("_n_salts")
    )
    dense_cells = checkpoint_to_table(salt_counts.filter(F.col("_n_salts") > 1))
    if not dense_cells.isEmpty():
        n_salts = F.coalesce("_n_salts", F.lit(1))
        salts = F.explode(F.sequence(F.lit(0), n_salts - 1)), F.pmod(
            F.xxhash64("b"), n_salts
        )
        # An explicit partition count stops AQE from coalescing the small salted partitions.
        left, right = (
            lookup_join(side, dense_cells, join_keys, "left")
            .select(*side.columns, salt.alias("_salt"))
            .repartition(get_shuffle_partitions(side.sparkSession), *join_keys, "_salt")
            for side, salt in zip((left, right), salts)
        )
        join_keys.append("_salt")
    return left.join(right, join_keys).filter(is_close).select(*keys, "a", "b")
