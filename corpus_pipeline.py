"""Pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.columns import with_storage_row_index
from roadwatch.llm.corpus import read_corpus_table
from roadwatch.llm.decontamination import find_contamination
from roadwatch.llm.jaccard import drop_near_duplicates
from roadwatch.llm.mixing import compute_capped_weights, mix_sources
from roadwatch.llm.queries import N_SHARDS
from roadwatch.llm.sharding import assign_shards
from roadwatch.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from roadwatch.sources.workspace import IterationCheckpointer, short_lived_checkpoints


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model fit on ``labels``. Empty documents are kept."""
    model = fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_pack_extra_columns(docs), model)
    return _unpack_extra_columns(
        scored_df.filter(F.col("score") < TOXICITY_THRESHOLD), docs
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Empty documents are deduplicated by id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words match the benchmark. Empty documents are kept."""
    flagged_df = find_contamination(
        _pack_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(flagged_df.filter(~F.col("contaminated")), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to an equal share and interleave all sources.

    Documents with a null source are treated as a single source.
    """
    mixed_df = mix_sources(_pack_extra_columns(docs), compute_capped_weights(docs))
    return _unpack_extra_columns(mixed_df.filter("in_mix").orderBy("position"), docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``position`` (in the mix), ``size``, ``shard``, ``part`` and ``slot`` columns.

    Slots follow the mix order, so merging the shards by position restores the interleaved stream.
    Documents are partitioned by language and length; partitioning by source would undo the mixing.
    """
    indexed_df = with_storage_row_index(docs, "position")
    dimensions = ["lang", F.log1p("n_chars")]
    return assign_shards(indexed_df, dimensions, n_shards=N_SHARDS, order="position")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory. Each stage's checkpoint replaces the previous one."""
    docs = read_corpus_table(spark, sf_dir)
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        with short_lived_checkpoints(spark):
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack non-text columns in a struct to prevent overwrites."""
    return docs.select(
        "doc_id", "text", "source", F.struct("*").dropFields("text").alias("rest")
    )


def _unpack_extra_columns(packed_df: DataFrame, input_df: DataFrame) -> DataFrame:
    columns = (
        F.col(name) if name == "text" else F.col("rest")[name]
        for name in input_df.columns
    )
    return packed_df.select(*columns).toDF(*input_df.columns)
