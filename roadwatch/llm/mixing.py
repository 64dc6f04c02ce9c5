"""Mix sources at target weights with Pfair scheduling, using only built-in Spark functions.

Each source's documents are shuffled and split into blocks. Block ``j`` of a source with normalized
weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``, and each
slot is assigned to the released block with the earliest deadline (Baruah et al., 1996). After any
number of slots, every source deviates from its target share by less than one block.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.columns import make_temp_column_names, with_shuffled_rank
from roadwatch.llm.spans import bind_once
from roadwatch.operators.joins import lookup_join
from roadwatch.session import get_shuffle_partitions
from roadwatch.sources.workspace import checkpoint_to_table

# The schedule's period is the sum of the weights. This caps the single cycle that is computed and
# broadcast, which limits weight precision but not the number of documents.
MAX_CYCLE = 20_000
_ROWS_PER_PARTITION = 50_000

Weights = Mapping[str | None, int]


class CappedWeights(dict[str | None, int]):
    """Source weights plus ``even_share``, the per-source document cap used for downsampling."""

    def __init__(self, weights: Weights, even_share: int):
        super().__init__(weights)
        self.even_share = even_share


def compute_capped_weights(
    docs: DataFrame, max_sources: int = 250, precision: int = 4000
) -> CappedWeights:
    """Weight sources by document count, capping each at an even share of the corpus.

    Each source is capped separately; null counts as one source. Sources outside the ``max_sources``
    largest, or with a share below ``1 / precision``, are pooled under ``None`` with their combined
    weight. If the pool is itself below that share, the smallest remaining source is added to it.

    Weights are rounded up to multiples of ``1 / precision``, so a rare source finishes early rather
    than lagging behind the others. Both limits affect only the order of a mix, not its contents.
    """
    sizes = checkpoint_to_table(docs.groupBy("source").count())
    n_docs, n_sources = sizes.agg(F.zeroifnull(F.sum("count")), F.count("*")).first()
    even_share = math.ceil(n_docs / max(n_sources, 1))
    capped_count = F.least("count", F.lit(even_share))
    total = sizes.agg(F.sum(capped_count)).first()[0] or 0
    eligible = sizes.filter(F.isnotnull("source") & (capped_count * precision >= total))
    top_sources = eligible.orderBy(F.desc("count"), "source").limit(max_sources)
    counts = {name: min(count, even_share) for name, count in top_sources.collect()}
    if n_pooled := total - sum(counts.values()):
        if n_pooled * precision < total:
            n_pooled += counts.popitem()[1]
        counts[None] = n_pooled
    scale = min(precision, total)
    weights = {name: math.ceil(count * scale / total) for name, count in counts.items()}
    return CappedWeights(weights, even_share)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_size: int = 8,
    seed: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Assign each document a position in a stream that interleaves each ``source`` by weight.

    ``weights`` are integers giving the target ratio of documents. The key ``None`` covers all
    unlisted sources, including null. Sources with no documents are skipped.

    A block holds ``block_size`` documents. If ``size`` names an integer column, such as a token
    count, then weights, blocks and positions use that unit instead. A document belongs to the block
    it starts in, so a source can deviate from its share by one additional document. Sizes that are
    null or below 1 are treated as 1.

    Adds the source's normalized weight, ``share``; the document's ``block``, with its ``release``,
    ``deadline`` and ``slot``; the stream's sort key, ``position``; and ``in_mix``, which is true up
    to the slot where the first source is exhausted. Later positions preserve the ratios of the
    remaining sources. Only a source's last block can be partial.

    With :func:`compute_capped_weights` and no ``size``, the mix instead continues until every
    source has reached its cap or is exhausted. A finished source leaves its slots empty, and its
    excess documents start a new block after the mix. Sources pooled under ``None`` are interleaved
    within the pool's blocks in proportion to their capped sizes.

    Every row is returned once. Rows with no weight get share 0, null scheduling columns and
    ``in_mix`` false. The shuffle key is a hash of ``seed``, ``doc_id`` and ``text``, so rows with
    duplicate or null ids are spread across the stream and across tasks like any others.
    """
    if any(weight < 0 or weight != int(weight) for weight in weights.values()):
        raise ValueError("Weights must be whole numbers, none of them negative")
    if block_size < 1:
        raise ValueError("The block size must be at least 1")
    names = [*sorted(name for name in weights if name is not None), None]
    spark, lane_expr = docs.sparkSession, _lane(names)
    doc_size = (
        F.lit(1) if size is None else F.greatest(F.col(size).cast("long"), F.lit(1))
    )
    totals = (
        docs.groupBy(lane_expr.alias("lane"))
        .agg(F.sum(doc_size), F.count("*"))
        .collect()
    )
    sizes = {lane: total for lane, total, _ in totals}
    quotas = [
        int(weights.get(name, 0)) * (lane in sizes) for lane, name in enumerate(names)
    ]
    quotas = [quota // (math.gcd(*quotas) or 1) for quota in quotas]
    period = sum(quotas)
    cycle = checkpoint_to_table(build_pfair_cycle(spark, quotas))

    lane_col, rank_col, turn_col, offset_col, time_col = make_temp_column_names(
        docs, "lane", "place", "turn", "offset", "due"
    )
    quota = F.nullif(F.lit(quotas)[F.col(lane_col)], F.lit(0))

    def with_slots(df: DataFrame, block: Column) -> DataFrame:
        keyed = df.withColumns(
            {"block": F.when(quota > 0, block), turn_col: block % quota}
        )
        joined = keyed.join(
            F.broadcast(cycle.toDF(lane_col, turn_col, offset_col)),
            [lane_col, turn_col],
            "left",
        )
        return joined.withColumn(
            "slot", _int_div(F.col("block"), quota) * period + F.col(offset_col)
        )

    with_lane = docs.withColumn(lane_col, lane_expr)
    pool_lane = len(names) - 1
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id", "text"), doc_size]
    is_capped = isinstance(weights, CappedWeights) and size is None
    if is_capped and pool_lane in sizes:
        is_pooled = F.col(lane_col) == pool_lane
        pooled, sizes[pool_lane] = _with_virtual_time(
            with_lane.filter(is_pooled), time_col, sort_keys, weights.even_share
        )
        with_lane = (
            with_lane.filter(~is_pooled)
            .withColumn(time_col, sort_keys[0])
            .unionByName(pooled)
        )
        sort_keys = [F.col(time_col), *sort_keys]

    n_partitions = max(
        [
            get_shuffle_partitions(spark),
            *(n_rows // _ROWS_PER_PARTITION for *_, n_rows in totals),
        ]
    )
    ranked = with_shuffled_rank(
        with_lane, rank_col, F.col(lane_col), sort_keys, n_partitions, doc_size
    )
    rank = F.col(rank_col)["rank"]
    block = F.col("block")
    slot = F.col("slot")

    lane_sizes = [sizes.get(lane, 0) for lane in range(len(names))]
    if is_capped:
        capped_sizes = [
            *(min(n, weights.even_share) for n in lane_sizes[:pool_lane]),
            lane_sizes[pool_lane],
        ]
        cycles = (
            math.ceil(n / (n_slots * block_size))
            for n, n_slots in zip(capped_sizes, quotas)
            if n_slots
        )
        n_cycles = F.lit(max(cycles, default=0)).cast("long")
        end_slot = n_cycles * period
        excess_rank = rank - F.lit(capped_sizes)[F.col(lane_col)]
        rank = F.when(excess_rank < 0, rank).otherwise(
            n_cycles * quota * block_size + excess_rank
        )
    else:
        n_blocks = [math.ceil(n / block_size) for n in lane_sizes]
        block_counts = spark.range(1).select(
            F.posexplode(F.lit(n_blocks)).alias(lane_col, "n")
        )
        end_slot = (
            with_slots(block_counts, F.col("n").cast("long"))
            .agg(F.min("slot"))
            .first()[0]
            or 0
        )

    output_columns = {
        "share": F.coalesce(quota / max(period, 1), F.lit(0.0)),
        "release": _release_time(block, quota, period),
        "deadline": _deadline(block, quota, period),
        "position": slot * block_size + rank % block_size,
        "in_mix": F.coalesce(slot < end_slot, F.lit(False)),
    }
    scheduled = with_slots(ranked, _int_div(rank, F.lit(block_size)))
    return scheduled.withColumns(output_columns).drop(
        lane_col, rank_col, turn_col, offset_col, time_col
    )


def build_pfair_cycle(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Build one schedule cycle, mapping each ``lane`` and ``turn`` to a slot ``offset``.

    ``lane`` is a source index and ``turn`` numbers its ``quotas[lane]`` blocks within the cycle.
    Deadline ties go to the lower lane.
    """
    period, n_lanes = sum(quotas), len(quotas)
    if period > MAX_CYCLE:
        raise ValueError(
            f"In lowest terms the weights add up to {period}, not at most {MAX_CYCLE}"
        )

    def make_state(served: Column, schedule: Column) -> Column:
        return F.struct(served.alias("served"), schedule.alias("schedule"))

    def schedule_slot(acc: Column, slot: Column) -> Column:
        def compute_priority(turn: Column, lane: Column) -> Column:
            quota = F.lit(list(quotas))[lane]
            is_released = F.when(quota > 0, _release_time(turn, quota, period) <= slot)
            return F.when(is_released, _deadline(turn, quota, period) * n_lanes + lane)

        def update_state(lane: Column) -> Column:
            served = F.transform(
                acc["served"], lambda n, i: n + (i == lane).cast("long")
            )
            entry = acc["served"][lane] * n_lanes + lane
            return make_state(served, F.concat(acc["schedule"], F.array(entry)))

        earliest = F.array_min(F.transform(acc["served"], compute_priority))
        return bind_once((earliest % n_lanes).cast("int"), update_state)

    initial_counts = F.array_repeat(F.lit(0), n_lanes).cast("array<long>")
    slots = F.slice(F.sequence(F.lit(0), F.lit(period)), 1, period)
    final_state = F.aggregate(
        slots, make_state(initial_counts, F.array().cast("array<long>")), schedule_slot
    )
    entries = spark.range(1).select(
        F.posexplode(final_state["schedule"]).alias("offset", "entry")
    )
    return entries.select(
        (F.col("entry") % n_lanes).cast("int").alias("lane"),
        _int_div(F.col("entry"), F.lit(n_lanes)).alias("turn"),
        "offset",
    )


def _with_virtual_time(
    docs: DataFrame, output_col: str, sort_keys: Sequence[Column], even_share: int
) -> tuple[DataFrame, int]:
    """Add an unsigned 64-bit virtual time that interleaves any number of sources.

    For a source capped at ``n``, document ``j`` is released at fraction ``j / n`` of the pass and
    due before ``(j + 1) / n``, so every source is always less than one document from its share.
    Each source has its own phase within these windows; otherwise the smallest would all coincide.
    Documents beyond ``even_share`` follow in a second pass, with the top bit set.

    Returns the DataFrame and the total capped document count.
    """
    source_col, count_col, rank_col = make_temp_column_names(
        docs, "source", "count", "place"
    )
    keyed = docs.withColumn(source_col, F.concat_ws(":", F.lit("source"), "source"))
    sizes = checkpoint_to_table(
        keyed.groupBy(source_col).agg(F.count("*").alias(count_col))
    )
    capped_count = F.least(count_col, F.lit(even_share))
    total, max_count = sizes.agg(F.sum(capped_count), F.max(count_col)).first()
    n_partitions = max(
        get_shuffle_partitions(docs.sparkSession), max_count // _ROWS_PER_PARTITION
    )
    ranked = with_shuffled_rank(
        keyed, rank_col, F.col(source_col), sort_keys, n_partitions
    )

    rank = F.col(rank_col)["rank"]
    phase = F.shiftrightunsigned(F.xxhash64(source_col), 44) / 2**20

    def compute_time(index: Column, count: Column) -> Column:
        return ((index + phase) / count * 2.0**63).cast("long")

    excess_time = compute_time(
        rank - capped_count, F.col(count_col) - capped_count
    ).bitwiseOR(-(2**63))
    virtual_time = F.when(
        rank < capped_count, compute_time(rank, capped_count)
    ).otherwise(excess_time)
    with_time = lookup_join(ranked, sizes, [source_col]).withColumn(
        output_col, virtual_time
    )
    return with_time.drop(source_col, count_col, rank_col), total


def _lane(names: Sequence[str | None]) -> Column:
    """Return the index of a row's source in ``names``, defaulting to the last index."""
    position = F.array_position(
        F.lit(list(names)).cast("array<string>"), F.col("source")
    )
    return (F.when(position > 0, position).otherwise(len(names)) - 1).cast("int")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _release_time(block: Column, quota: Column, period: int) -> Column:
    return _int_div(block * period, quota)


def _deadline(block: Column, quota: Column, period: int) -> Column:
    return _int_div((block + 1) * period + quota - 1, quota)
