"""Sharding by a k-d tree: shards of near equal bytes, each holding documents of like metadata."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roadwatch.llm.columns import make_temp_column_names, with_shuffled_rank
from roadwatch.llm.spans import bind_once
from roadwatch.session import get_shuffle_partitions
from roadwatch.sources.workspace import checkpoint_to_table, short_lived_checkpoints

# What a document weighs besides its text: its id.
ID_BYTES = 8

# A row's key along a dimension is its coordinate on a grid, above a hash that breaks ties.
_GRID_BITS, _TIE_BITS = 16, 46
_HISTOGRAM_CELLS = 1 << 16


class _TreeLevel(NamedTuple):
    """One level of the tree. Rows of node ``n`` go right if their key is at least ``cuts[n]``."""

    dimensions: np.ndarray
    cuts: np.ndarray


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str | Column],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    part_bytes: int = 128 << 20,
    order: str | None = None,
) -> DataFrame:
    """Add each document's ``size`` in bytes, its ``shard``, and its ``slot`` there, from 0.

    The corpus is halved again and again, each time along the dimension that is widest in the
    node, relative to the whole corpus, and at the exact median by bytes. That ends with leaves of
    about ``target_bytes``, or with ``n_shards`` leaves if given; a node with an odd number of
    leaves splits in their ratio. Shards differ from the mean by at most the largest document.
    Only histograms reach the application's own process, and they grow with the number of shards.

    Numbers keep their order, with null and NaN lowest; other values are placed by hash. Ties are
    broken by a hash of ``doc_id`` and ``text``, so a value or an id of any frequency is split,
    while rows that agree in all these stay together. A null text counts as empty. With few
    documents, some shards stay empty.

    Slots follow that hash, and each shard is sorted as consecutive ``part``s of at most about
    ``part_bytes``. If ``order`` names a column of whole numbers, slots follow it instead, with its
    nulls scattered by the hash. Parts then cover equal ranges of it, so it should be spread evenly
    over every shard, as the positions of a mix are.
    """
    if not dimensions:
        raise ValueError("At least one dimension is needed")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ID_BYTES
    values = _encode_dimensions(docs, dimensions)
    draw = F.xxhash64("doc_id", "text")
    with short_lived_checkpoints(docs.sparkSession):
        points = checkpoint_to_table(
            docs.select(values, draw, size).toDF("values", "draw", "size")
        )
        bounds, total = _compute_bounds_and_size(points, len(dimensions))
        n_shards = n_shards or max(1, math.ceil(total / target_bytes))
        keyed = points.select(
            _keys(F.col("values"), F.col("draw"), bounds).alias("keys"), "size"
        )
        tree = _build_tree(keyed, len(dimensions), total, n_shards)

    leaf = bind_once(
        _keys(values, draw, bounds), lambda keys: _find_leaf_node(keys, tree)
    )
    shard = F.shiftright(leaf.cast("long") * n_shards, len(tree)).cast("int")
    sharded = docs.withColumns({"size": size, "shard": shard})
    [place] = make_temp_column_names(docs, "place")
    n_parts = math.ceil(
        max(total / part_bytes, get_shuffle_partitions(docs.sparkSession)) / n_shards
    )
    draws = [draw]
    if order is not None:
        draws = [
            F.coalesce(_scale_to_uint64(docs, order), draw),
            F.col(order).cast("long"),
            draw,
        ]
    ranked = with_shuffled_rank(sharded, place, F.col("shard"), draws, n_parts)
    part = F.col(place)["part"].cast("int")
    slot = F.col(place)["rank"]
    return ranked.withColumns({"part": part, "slot": slot}).drop(place)


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write :func:`assign_shards`' rows to a new folder as ``shard=/part=``, and read them back."""
    ordered = sharded.sortWithinPartitions("shard", "part", "slot")
    ordered.write.partitionBy("shard", "part").parquet(folder, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(folder)


def _scale_to_uint64(docs: DataFrame, name: str) -> Column:
    """A column's values, in order, spread over the unsigned 64-bit numbers like hashes."""
    value = F.col(name).cast("double")
    low, high = docs.agg(F.zeroifnull(F.min(value)), F.zeroifnull(F.max(value))).first()
    return F.shiftleft(
        ((value - low) / (high - low or 1) * ((1 << 32) - 1)).cast("long"), 32
    )


def _encode_dimensions(docs: DataFrame, dimensions: Sequence[str | Column]) -> Column:
    numbers = []
    for dimension, field in zip(dimensions, docs.select(*dimensions).schema):
        value = F.col(dimension) if isinstance(dimension, str) else dimension
        number = value if isinstance(field.dataType, NumericType) else F.xxhash64(value)
        numbers.append(number.cast("double"))
    return F.array(*numbers)


def _compute_bounds_and_size(
    points: DataFrame, n_dimensions: int
) -> tuple[list[list[float]], int]:
    """The least and greatest finite value of each dimension, and the size of the corpus."""
    values = (F.col("values")[number] for number in range(n_dimensions))
    finite = (F.when(F.abs(value) < math.inf, value) for value in values)
    ends = (
        F.array(F.zeroifnull(F.min(value)), F.zeroifnull(F.max(value)))
        for value in finite
    )
    *bounds, total = points.agg(*ends, F.sum("size")).first()
    return bounds, total or 0


def _keys(values: Column, draw: Column, bounds: Sequence[Sequence[float]]) -> Column:
    keys = []
    for number, (low, high) in enumerate(bounds):
        value = F.coalesce(F.nanvl(values[number], F.lit(low)), F.lit(low))
        fraction = F.least(
            F.greatest((value - low) / (high - low or 1), F.lit(0)), F.lit(1)
        )
        coordinate = (fraction * ((1 << _GRID_BITS) - 1)).cast("long")
        keys.append(
            F.shiftleft(coordinate, _TIE_BITS) + draw.bitwiseAND((1 << _TIE_BITS) - 1)
        )
    return F.array(*keys)


def _array_literal(values: np.ndarray) -> Column:
    """An array that is handed over as one string, however long it is, and parsed once."""
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        "array<bigint>"
    )


def _lookup_by_node(values: np.ndarray) -> Column:
    return _array_literal(values)[F.col("node")]


def _find_leaf_node(keys: Column, tree: Sequence[_TreeLevel]) -> Column:
    """The number of the node below the tree's last level that a row's keys lead to."""
    if not tree:
        return F.lit(0)
    dimensions, cuts = (_array_literal(np.concatenate(levels)) for levels in zip(*tree))

    def descend(node: Column, n_above: Column) -> Column:
        goes_right = (
            keys[dimensions[n_above + node].cast("int")] >= cuts[n_above + node]
        )
        return 2 * node + goes_right.cast("int")

    return F.aggregate(
        F.lit([(1 << level) - 1 for level in range(len(tree))]), F.lit(0), descend
    )


def _build_tree(
    points: DataFrame, n_dimensions: int, total: int, n_shards: int
) -> list[_TreeLevel]:
    """Split all nodes of a level at once. Node ``n`` of level ``l`` begins at shard ``nS >> l``."""
    tree = []
    for level in range((n_shards - 1).bit_length()):
        placed = points.withColumn("node", _find_leaf_node(F.col("keys"), tree))
        keys = [F.col("keys")[number] for number in range(n_dimensions)]
        measured = placed.groupBy("node").agg(
            F.sum("size"), *map(F.min, keys), *map(F.max, keys)
        )
        nodes, *measures = _collect_sorted_columns(measured)
        stats = np.zeros((len(measures), 1 << level), np.int64)
        stats[:, nodes] = measures
        (sizes,), lows, highs = np.split(stats, [1, 1 + n_dimensions])
        widest = np.argmax((highs >> _TIE_BITS) - (lows >> _TIE_BITS), axis=0)

        # Aiming at the boundary's place in the whole corpus keeps rounding from adding up.
        every = np.arange(1 << level)
        first = every * n_shards >> level
        boundary = (2 * every + 1) * n_shards >> (level + 1)
        wanted = boundary * (total / n_shards) - (np.cumsum(sizes) - sizes)
        along = placed.withColumn(
            "key", F.col("keys")[_lookup_by_node(widest).cast("int")]
        )
        cuts = _find_weighted_splits(
            along, lows[widest, every], highs[widest, every], wanted
        )
        tree.append(_TreeLevel(widest, np.where(boundary > first, cuts, 0)))
    return tree


def _find_weighted_splits(
    points: DataFrame, low: np.ndarray, high: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """For each node, the key below which lie as nearly as possible the ``wanted`` bytes.

    Each pass sums a histogram of the keys still in question, and goes on with the cell in which
    the wanted total is reached, until that holds a single key.
    """
    key = F.col("key")
    n_cells = int(np.clip(_HISTOGRAM_CELLS // len(low), 16, 4096))
    cuts = np.zeros_like(low)
    while True:
        width = _lookup_by_node((high - low) // n_cells + 1)
        cell = F.call_function("div", key - _lookup_by_node(low), width)
        cell = F.when(
            key.between(_lookup_by_node(low), _lookup_by_node(high)), cell
        ).otherwise(-1)
        cells = _collect_sorted_columns(
            points.groupBy("node", cell).agg(F.sum("size"), F.min(key), F.max(key))
        )
        node, _, sizes, least, greatest = cells[:, cells[1] >= 0]
        nodes, firsts, counts = np.unique(node, return_index=True, return_counts=True)
        before = np.cumsum(sizes) - sizes
        goal = before[firsts] + wanted[nodes]
        chosen = np.clip(np.searchsorted(before, goal) - 1, firsts, firsts + counts - 1)
        low[nodes], high[nodes] = least[chosen], greatest[chosen]
        wanted[nodes] = goal - before[chosen]
        if (low == high).all():
            cuts[nodes] = low[nodes] + (2 * wanted[nodes] > sizes[chosen])
            return cuts


def _collect_sorted_columns(summary: DataFrame) -> np.ndarray:
    """The columns of a small table of whole numbers, sorted from left to right."""
    columns = np.array(
        [column.to_numpy() for column in summary.toArrow().columns], np.int64
    )
    return columns[:, np.lexsort(columns[::-1])]
