"""Adding columns to documents: from numpy code that sees bounded runs of texts, and by rank."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from roadwatch.llm.arrays import lengths_to_offsets, is_run_start
from roadwatch.operators.joins import lookup_join
from roadwatch.sources.workspace import checkpoint_to_table

# Runs of this size keep numpy's working arrays small, and mostly in the processor's cache.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 32


def make_temp_column_names(rows: DataFrame, *names: str) -> list[str]:
    """Names for working columns that clash with none of a frame's own."""
    taken = {name.lower() for name in rows.columns}
    prefix = "_"
    while any(prefix + name in taken for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts; only its last text takes a run past ``chunk_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    cuts = np.flatnonzero(is_run_start(lengths_to_offsets(sizes)[:-1] // chunk_bytes))[
        1:
    ].tolist()
    return map(slice, [0, *cuts], [*cuts, len(texts)])


def apply_text_udf(
    compute: Callable[[pa.Array], pa.StructArray],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """The struct that ``compute`` gives for each ``text``, which it sees as empty if null.

    Only the text goes to Python. The call is marked nondeterministic merely so that the optimiser
    does not repeat it for each field or filter that uses it.
    """
    struct = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct)

    def per_text(texts: pa.Array) -> pa.Array:
        results = (
            compute(texts[run].fill_null(""))
            for run in iter_text_chunks(texts, chunk_bytes)
        )
        return pa.concat_arrays([result.cast(arrow_type) for result in results])

    return F.arrow_udf(per_text, struct).asNondeterministic()("text")


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, in place of any with the same names."""
    [held] = make_temp_column_names(rows, "fields")
    rows = rows.withColumn(held, struct)
    names = rows.schema[held].dataType.names
    return rows.withColumns({name: F.col(held)[name] for name in names}).drop(held)


def with_storage_row_index(rows: DataFrame, name: str) -> DataFrame:
    """Number the rows of a Parquet table from 0 in the order in which they were written.

    A scan takes files in any order, so this is what recovers the order of a sorted table. Rows that
    do not come straight from Parquet files have no such order, and get null.
    """
    file, row, before = make_temp_column_names(rows, "file", "row", "before")
    try:
        stored = rows.metadataColumn("_metadata")
        located = rows.withColumns(
            {file: stored["file_path"], row: stored["row_index"]}
        )
    except AnalysisException:
        return rows.withColumn(name, F.lit(None).cast("long"))
    task = F.regexp_extract(file, r"/part-(\d+)[^/]*$", 1).try_cast("long")
    n_before = F.sum("count").over(Window.orderBy(task, file)) - F.col("count")
    offsets = checkpoint_to_table(
        located.groupBy(file).count().select(file, n_before.alias(before))
    )
    numbered = lookup_join(located, offsets, [file]).withColumn(
        name, F.col(before) + F.col(row)
    )
    return numbered.drop(file, row, before)


def with_shuffled_rank(
    rows: DataFrame,
    name: str,
    group: Column,
    draws: Sequence[Column],
    n_parts: int,
    size: Column | None = None,
) -> DataFrame:
    """Number each non-null group's rows from 0 in the order of some 64-bit hashes.

    A group of any size is cut by the leading bits of the first hash into at least ``n_parts``
    consecutive parts. Each is sorted on its own, and offset by the counts of those before it.
    The added struct has the ``part`` and the ``rank``; the rows stay partitioned by group and part.
    With a ``size``, a row's rank is the total size of the rows before it instead of their number.
    """
    size = F.lit(1) if size is None else size
    key, part, order, before = make_temp_column_names(
        rows, "group", "part", "order", "before"
    )
    bits = max(1, (n_parts - 1).bit_length())
    parted = rows.withColumns(
        {
            key: group,
            part: F.shiftrightunsigned(draws[0], 64 - bits),
            order: F.array(*draws),
        }
    )
    n_before = F.sum("count").over(Window.partitionBy(key).orderBy(part)) - F.col(
        "count"
    )
    totals = parted.groupBy(key, part).agg(F.sum(size).alias("count"))
    offsets = totals.select(key, part, n_before.alias(before))
    in_order = Window.partitionBy(key, part).orderBy(order)
    within = F.zeroifnull(
        F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    ranked = lookup_join(
        parted.withColumn(name, within), checkpoint_to_table(offsets), [key, part]
    )
    place = F.struct(
        F.col(part).alias("part"), (F.col(before) + F.col(name)).alias("rank")
    )
    return ranked.withColumn(name, place).drop(key, part, order, before)
