"""Near-duplicate detection using an exact Jaccard join on word shingles with PartEnum signatures.

1. Documents with identical shingle sets are linked directly, and only the lowest id is compared.
2. Each document drops its most frequent signatures, up to its spare count. This prunes boilerplate
   signatures and leaves most documents with no shared signature at all.
3. For each remaining signature, a document is assigned to the *neighbourhood* of the first document
   with that signature (the *pivot*), so any two similar documents share a neighbourhood.
4. Neighbourhoods are compared in bounded-size blocks, which emit spanning edges, not all pairs.
   Cross-block comparisons skip pairs already known to be in the neighbourhood's largest component,
   so a large cluster of near duplicates takes linear time.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadwatch.llm.arrays import to_struct_array, list_sums, mix64, list_parent_indices
from roadwatch.llm.columns import apply_text_udf
from roadwatch.llm.part_enum import PartEnum, build_shingle_sets
from roadwatch.llm.signature_census import count_shared_signatures
from roadwatch.operators.graphs import connected_components
from roadwatch.operators.joins import lookup_join, semi_join
from roadwatch.sources.workspace import (
    IterationCheckpointer,
    checkpoint_to_table,
    short_lived_checkpoints,
)

# Small sets get a minimum weight so a block holds about this many, bounding its overlap matrix.
_MAX_BLOCK_SETS = 512
BLOCK_SHINGLES = 250_000
_COLUMNS_PER_BATCH = 4096
_FINGERPRINT_SCHEMA = "n_shingles BIGINT, low BIGINT, high BIGINT"
_EDGE_SCHEMA = "a BIGINT, b BIGINT"


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the near-duplicate ``component_id`` of each document.

    A document's shingle set is the distinct ``shingle_words``-word n-grams of its full text, split
    on ASCII whitespace with A-Z lowercased; a shorter text is a single shingle. Shingles are
    compared by 64-bit hash. Two documents share an edge if their Jaccard similarity is at least
    ``threshold``, and ``component_id`` is the lowest id in the connected component.

    Null or blank text has an empty set and no edges. Rows with the same id form one node, with
    edges from all of their texts. Rows with a null id are not matched and get a null component.
    """
    with short_lived_checkpoints(docs.sparkSession):
        join = _SimilarityJoin(docs, threshold, shingle_words, block_shingles)
        labelled = lookup_join(join.fingerprints, join.components(), ["doc_id"], "left")
        component_id = F.coalesce("component", "doc_id").alias("component_id")
        return _materialize_result(
            labelled.select("doc_id", "set.n_shingles", component_id)
        )


def jaccard_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the edges of :func:`jaccard_components`: ids ``a`` < ``b`` and their ``similarity``.

    Documents with identical sets are represented by the lowest id: each duplicate appears once, as
    its ``b`` with similarity 1. All similar pairs of distinct sets are returned, so unlike finding
    components, this is quadratic in the size of a near-duplicate cluster.
    """
    with short_lived_checkpoints(docs.sparkSession):
        return _materialize_result(
            _SimilarityJoin(docs, threshold, shingle_words, block_shingles).pairs()
        )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the lowest id in each component found by :func:`jaccard_components`.

    If several rows have that id, keep the one whose text sorts last. Rows with a null id are kept.
    """
    components = jaccard_components(docs, **kwargs).dropna()
    row_counts = components.groupBy("doc_id", "component_id").count()
    is_canonical = F.col("doc_id") == F.col("component_id")
    affected = checkpoint_to_table(
        row_counts.filter(~is_canonical | (F.col("count") > 1))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unaffected = lookup_join(rows, affected.select("doc_id"), ["doc_id"], "left_anti")
    repeated = lookup_join(
        rows, affected.filter(is_canonical).select("doc_id"), ["doc_id"], "left_semi"
    )
    deduplicated = repeated.groupBy("doc_id").agg(
        F.max_by("row", F.struct("row.text")).alias("row")
    )
    return unaffected.union(deduplicated).select("row.*")


def _materialize_result(result: DataFrame) -> DataFrame:
    """Checkpoint a result separately so that it outlives the intermediate tables."""
    return IterationCheckpointer(result.sparkSession).store(result)


def _assign_neighbourhoods(signature_counts: DataFrame) -> DataFrame:
    """Return the pivots of each document's signatures after pruning its spare signatures.

    ``home`` is the document's lowest pivot.
    """
    by_frequency = Window.partitionBy("doc_id", "scheme").orderBy(
        F.desc("n_holders"), "pivot"
    )
    cumulative = signature_counts.repartition("doc_id").withColumn(
        "so_far", F.sum("n").over(by_frequency)
    )
    pivots = cumulative.filter("so_far > spare").select("pivot", "doc_id").distinct()
    return pivots.withColumn("home", F.min("pivot").over(Window.partitionBy("doc_id")))


class _SimilarityJoin:
    """Finds identical sets and candidate neighbourhoods, then compares neighbourhood members."""

    def __init__(
        self, docs: DataFrame, threshold: float, width: int, block_shingles: int
    ):
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._n_blocks = (
            F.ceil(F.sum("weight") / block_shingles).cast("int").alias("n_blocks")
        )
        part_enum = PartEnum(self._threshold)

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        fingerprint = apply_text_udf(
            partial(_compute_fingerprints, width=width), _FINGERPRINT_SCHEMA
        )
        self.fingerprints = checkpoint_to_table(
            texts.select("doc_id", fingerprint.alias("set"))
        )
        valid = self.fingerprints.filter("doc_id IS NOT NULL AND set.n_shingles > 0")
        distinct_sets = valid.groupBy("set").agg(
            F.min("doc_id").alias("a"), F.count("*").alias("n")
        )
        canonical = checkpoint_to_table(distinct_sets)
        duplicates = lookup_join(valid, canonical.filter("n > 1"), ["set"]).filter(
            "doc_id != a"
        )
        self._copies = duplicates.select("a", F.col("doc_id").alias("b"))

        n_shingles = valid.agg(F.sum("set.n_shingles")).first()[0] or 0
        signature_counts = count_shared_signatures(
            texts.dropna(), part_enum, width, n_shingles
        )
        weight = F.greatest("set.n_shingles", F.lit(block_shingles // _MAX_BLOCK_SETS))
        weights = canonical.select(F.col("a").alias("doc_id"), weight.alias("weight"))
        members = checkpoint_to_table(
            _assign_neighbourhoods(signature_counts).join(weights, "doc_id")
        )
        # Skip a neighbourhood whose members all have the same other home; they are compared there.
        is_covered = (F.min("home") == F.max("home")) & (
            F.min("home") != F.col("pivot")
        )
        is_needed = ((F.count("*") > 1) & ~is_covered).alias("is_needed")
        sizes = members.groupBy("pivot").agg(self._n_blocks, is_needed)
        self._sizes = checkpoint_to_table(sizes.filter("is_needed"))
        self._members = lookup_join(members, self._sizes, ["pivot"])

        shingles = apply_text_udf(
            partial(_compute_shingle_lists, width=width), "shingles ARRAY<BIGINT>"
        )
        candidates = semi_join(texts, self._members, "doc_id").distinct()
        self._sets = checkpoint_to_table(
            candidates.select("doc_id", shingles.alias("set"))
        )

    def components(self) -> DataFrame:
        """Return the ``component`` of each ``doc_id`` that has at least one edge."""
        components = self._components(self._copies.union(self._links_within_blocks()))
        if self._sizes.filter("n_blocks > 1").isEmpty():
            return components
        known_edges = components.filter("doc_id != component").toDF("a", "b")
        return self._components(
            known_edges.union(self._links_across_blocks(components))
        )

    def pairs(self) -> DataFrame:
        """Return all edges, deduplicating pairs found in more than one neighbourhood."""
        block = F.pmod(F.xxhash64("doc_id"), "n_blocks")
        layout = {"block": block, "n_stray": F.col("n_blocks"), "n_core": F.lit(0)}
        edges = self._tiles(self._members.withColumns(layout)).mapInArrow(
            partial(
                _compare_blocks, report=_build_all_edges, threshold=self._threshold
            ),
            f"{_EDGE_SCHEMA}, similarity DOUBLE",
        )
        return edges.union(self._copies.withColumn("similarity", F.lit(1.0))).distinct()

    @staticmethod
    def _components(edges: DataFrame) -> DataFrame:
        return checkpoint_to_table(
            connected_components(edges).toDF("doc_id", "component")
        )

    def _links_within_blocks(self) -> DataFrame:
        """Find edges within blocks. Hashing large neighbourhoods twice connects most of a dense one."""
        salts = F.sequence(F.lit(0), (F.col("n_blocks") > 1).cast("int"))
        block = 2 * F.pmod(F.xxhash64("doc_id", "pivot", "deal"), "n_blocks") + F.col(
            "deal"
        )
        assignments = self._members.withColumn("deal", F.explode(salts)).withColumn(
            "block", block
        )
        return self._links(_blocks(assignments, self._sets).select("sets"))

    def _links_across_blocks(self, components: DataFrame) -> DataFrame:
        """Find cross-block edges, skipping pairs in a neighbourhood's core (largest component)."""
        multi_block = self._members.filter("n_blocks > 1").select(
            "pivot", "doc_id", "weight"
        )
        labelled = lookup_join(multi_block, components, ["doc_id"], "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        sizes = labelled.groupBy("pivot", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("main")
        flagged = lookup_join(
            labelled,
            checkpoint_to_table(sizes.groupBy("pivot").agg(largest)),
            ["pivot"],
        )
        flagged = flagged.withColumn("in_core", F.col("component") == F.col("main"))

        def count_blocks_where(condition: Column) -> Column:
            return F.max(F.when(condition, F.col("n_blocks")))

        in_core = F.col("in_core")
        n_non_core = F.col("n_stray")
        n_core = F.col("n_core")
        layouts = (
            flagged.groupBy("pivot", "in_core")
            .agg(self._n_blocks)
            .groupBy("pivot")
            .agg(
                count_blocks_where(~in_core).alias("n_stray"),
                count_blocks_where(in_core).alias("n_core"),
            )
        )
        id_hash = F.xxhash64("doc_id")
        block = F.when(in_core, n_non_core + F.pmod(id_hash, n_core)).otherwise(
            F.pmod(id_hash, n_non_core)
        )
        unresolved = lookup_join(
            flagged, checkpoint_to_table(layouts.dropna()), ["pivot"]
        )
        return self._links(self._tiles(unresolved.withColumn("block", block)))

    def _tiles(self, assignments: DataFrame) -> DataFrame:
        """Pair each non-core block (the first ``n_stray``) with itself and every later block."""
        block, n_non_core, n_core = map(F.col, ("block", "n_stray", "n_core"))
        blocks = _blocks(
            assignments,
            semi_join(self._sets, assignments, "doc_id"),
            "n_stray",
            "n_core",
        )
        right_block = F.explode(F.sequence(block, n_non_core + n_core - 1))
        left_block = F.explode(F.sequence(F.lit(0), F.least(block, n_non_core - 1)))
        left = blocks.filter(block < n_non_core).select(
            "pivot", block, right_block, "sets"
        )
        right = blocks.select("pivot", left_block, block, "sets")
        join_keys = ["pivot", "row", "column"]
        tiles = left.toDF(*join_keys, "sets").join(
            right.toDF(*join_keys, "others").hint("merge"), join_keys
        )
        return tiles.select("sets", "others")

    def _links(self, tiles: DataFrame) -> DataFrame:
        compare = partial(
            _compare_blocks, report=_build_spanning_edges, threshold=self._threshold
        )
        return tiles.mapInArrow(compare, _EDGE_SCHEMA)


def _blocks(assignments: DataFrame, sets: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect the members' shingle ``sets`` into one row per neighbourhood and block."""
    with_sets = assignments.join(sets, "doc_id").repartition("pivot", "block")
    block_sets = F.collect_list(F.struct("doc_id", "set.shingles")).alias("sets")
    return with_sets.groupBy("pivot", "block", *extra_cols).agg(block_sets)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.StructArray:
    hashes, offsets = build_shingle_sets(texts, width)
    low, high = (
        list_sums(values, offsets).view(np.int64) for values in (hashes, mix64(hashes))
    )
    return to_struct_array(n_shingles=np.diff(offsets), low=low, high=high)


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.StructArray:
    hashes, offsets = build_shingle_sets(texts, width)
    return to_struct_array(
        shingles=pa.LargeListArray.from_arrays(offsets, hashes.view(np.int64))
    )


def _compare_blocks(
    tiles: Iterator[pa.RecordBatch], report: Callable[..., dict], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield edges for similar pairs. Each row holds two blocks, or one to compare with itself."""
    for batch in filter(len, tiles):
        rows = ([block.values for block in row] for row in zip(*batch.columns))
        results = [report(*_find_similar_pairs(blocks, threshold)) for blocks in rows]
        edges = {
            name: np.concatenate([result[name] for result in results])
            for name in results[0]
        }
        yield pa.record_batch(edges).filter(edges["a"] != edges["b"])


def _find_similar_pairs(
    blocks: list[pa.StructArray], threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return the blocks' ids, both indices into them for each similar pair, and its similarity."""
    members = pa.concat_arrays(blocks)
    ids = members.field("doc_id").to_numpy()
    shingle_lists = members.field("shingles")
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    left = slice(0, len(blocks[0]))
    right = slice(len(ids) - len(blocks[-1]), len(ids))
    intersection = _count_shared_shingles(
        shingle_lists.flatten().to_numpy(), sizes, left, right
    )
    union = sizes[left, None] + sizes[None, right] - intersection
    a, b = np.nonzero(
        threshold.denominator * intersection >= threshold.numerator * union
    )
    return ids, a, b + right.start, intersection[a, b] / union[a, b]


def _build_all_edges(
    ids: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> dict:
    low, high = np.sort([ids[a], ids[b]], axis=0)
    return {"a": low, "b": high, "similarity": similarity}


def _build_spanning_edges(
    ids: np.ndarray, a: np.ndarray, b: np.ndarray, similarity: np.ndarray
) -> dict:
    """Return an edge from each id to the first member of its connected component."""
    parent = np.arange(len(ids))
    while (is_unmerged := parent[a] != parent[b]).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return {"a": ids, "b": ids[parent]}


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Count shingles shared by different sets, multiplying their incidence matrix in chunks."""
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    row = list_parent_indices(sizes)[order[is_shared]]
    column = np.cumsum(~np.append(False, is_repeat)[is_shared]) - 1
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    for start in range(0, column.max(initial=-1) + 1, _COLUMNS_PER_BATCH):
        entries = slice(*np.searchsorted(column, [start, start + _COLUMNS_PER_BATCH]))
        chunk = np.zeros((len(sizes), column[entries][-1] - start + 1), np.float32)
        chunk[row[entries], column[entries] - start] = 1
        counts += (chunk[left] @ chunk[right].T).astype(np.int64)
    return counts
