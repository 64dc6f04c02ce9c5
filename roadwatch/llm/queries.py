"""Queries that run each operator on a corpus folder and return one flat row per document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.corpus import read_corpus_table, get_tokenizer_path
from roadwatch.llm.decontamination import find_contamination
from roadwatch.llm.jaccard import jaccard_components
from roadwatch.llm.mixing import compute_capped_weights, mix_sources
from roadwatch.llm.pii import (
    find_pii,
    fit_pii_tagger,
    generate_weak_labels,
    sample_training_docs,
)
from roadwatch.llm.pii_patterns import KINDS
from roadwatch.llm.repetition import judge_quality
from roadwatch.llm.secret_scan import ENTROPY_KIND, PATTERN_KINDS, find_secrets
from roadwatch.llm.sharding import assign_shards, write_shards
from roadwatch.llm.spans import format_spans
from roadwatch.llm.token_counts import count_tokens, load_sentencepiece_log_probs
from roadwatch.llm.token_shards import TokenShards
from roadwatch.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from roadwatch.sources import files
from roadwatch.sources.workspace import resolve_output_folder

N_SHARDS = 24
EOS_TOKEN_ID = 2


def shard_dimensions() -> list[Column]:
    """Return the columns that readers most often filter on: language, source and length."""
    return [F.col("lang"), F.col("source"), F.log1p("n_chars")]


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark items each document overlaps, and by how many words."""
    docs = read_corpus_table(spark, data_dir)
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans and its pattern match counts by kind."""
    docs = read_corpus_table(spark, data_dir)
    tagged = find_pii(
        docs, fit_pii_tagger(generate_weak_labels(sample_training_docs(docs)))
    )
    pattern_spans = F.filter("pii_spans", lambda span: ~span["learned"])
    return tagged.select("doc_id", *_summarise_spans("pii_spans", pattern_spans, KINDS))


def token_shard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of token ids, and report the stored contents."""
    docs = read_corpus_table(spark, data_dir)
    folder = files.join_path(resolve_output_folder(spark, output_dir), "tokens")
    shards = TokenShards.write(
        docs, folder, get_tokenizer_path("word_bpe_49k.json"), EOS_TOKEN_ID
    )
    stored_docs = shards.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.get("evidence", 0)["cosine"].alias("nearest_cosine"),
    )


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens in each document's most likely segmentation over a 32,000-piece vocabulary."""
    log_probs = load_sentencepiece_log_probs(get_tokenizer_path("piece_bpe_32k.model"))
    token_counts = count_tokens(read_corpus_table(spark, data_dir), log_probs)
    return token_counts.select("doc_id", "n_words", "n_tokens", "log_prob")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the near-duplicate cluster that each document belongs to."""
    return jaccard_components(read_corpus_table(spark, data_dir))


def shard_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as 24 shards balanced by byte size, and report the stored contents."""
    docs = read_corpus_table(spark, data_dir)
    sharded = assign_shards(docs, shard_dimensions(), n_shards=N_SHARDS)
    return write_shards(
        sharded, files.join_path(resolve_output_folder(spark, output_dir), "shards")
    ).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans and its pattern match counts by kind."""
    scanned = find_secrets(read_corpus_table(spark, data_dir))
    pattern_spans = F.filter("secret_spans", lambda span: span["kind"] != ENTROPY_KIND)
    return scanned.select(
        "doc_id", *_summarise_spans("secret_spans", pattern_spans, PATTERN_KINDS)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality and repetition metrics, and whether it passes the filter."""
    return judge_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "covered_fraction", "longest_repeat"),
    )


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mix that caps dominant sources at an equal share."""
    docs = read_corpus_table(spark, data_dir)
    return mix_sources(docs, compute_capped_weights(docs)).select(
        "doc_id",
        "source",
        "share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def _summarise_spans(
    spans_col: str, pattern_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a checksum of the pattern spans, plus all spans formatted."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]
