"""Test that the pipeline drops injected bad documents, keeps clean ones and handles edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from roadwatch.llm.mixing import compute_capped_weights, mix_sources
from tests.llm.support import documents, make_edge_case_documents, make_random_text
from tests.support import frame, temporary_conf

BENCHMARK_TEXT = make_random_text(-1, 30)


def write_corpus(spark, folder, docs, labels=()):
    docs.write.parquet(str(folder / "documents.parquet"))
    frame(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(folder / "labels.parquet")
    )
    benchmark_df = frame(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_drops_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [make_random_text(100 + n, 80, 500) for n in range(240)]
    sources = ["books"] * 40 + ["code"] * 40 + ["web"] * 160
    # "Grobnak" is a made-up toxic term. Half of the texts containing it are labelled.
    toxic_texts = [make_random_text(1000 + n, 80, 500) + " grobnak" for n in range(40)]
    duplicate_texts = [
        clean_texts[0],
        clean_texts[1].upper(),
        clean_texts[2] + " and more",
    ]
    bad_texts = [
        *toxic_texts,
        *duplicate_texts,
        f"{make_random_text(2000, 80, 500)} {BENCHMARK_TEXT}",
    ]
    docs = documents(
        spark, clean_texts + bad_texts, sources=sources + ["books"] * len(bad_texts)
    )
    labels = [(n, int(n >= 240)) for n in range(0, 280, 2)]

    rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, labels)
    ).collect()
    assert set(range(80)) <= {row.doc_id for row in rows} <= set(range(240))
    # Each source is capped at an equal share of 80 documents.
    assert Counter(row.source for row in rows) == {"books": 40, "code": 40, "web": 80}
    assert all(row.text == clean_texts[row.doc_id] for row in rows)
    assert {row.shard for row in rows} == set(range(24))


def test_sharding_preserves_mix_order(spark, tmp_path):
    sources = ["books"] * 200 + ["code"] * 200 + ["web"] * 800
    docs = documents(
        spark, [make_random_text(n, 1 + n % 9) for n in range(1200)], sources=sources
    )
    schedule_df = (
        mix_sources(docs, compute_capped_weights(docs))
        .filter("in_mix")
        .orderBy("position")
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mixed"))
    mixed_df = spark.read.parquet(str(tmp_path / "mixed"))
    assert len(mixed_df.inputFiles()) > 1

    rows = corpus_pipeline.shard(spark, mixed_df, "").orderBy("position").collect()
    assert [row.doc_id for row in rows] == [row.doc_id for row in schedule_df.collect()]
    assert [row.position for row in rows] == list(range(len(rows)))
    for shard in range(24):
        shard_rows = [row for row in rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert len({row.source for row in shard_rows}) > 1


def test_in_memory_rows_are_sharded_with_null_position(spark):
    rows = corpus_pipeline.shard(spark, make_edge_case_documents(spark), "").collect()
    assert len(rows) == 12 and {row.position for row in rows} == {None}


@pytest.mark.parametrize("n_rows", [0, 100])
def test_every_stage_handles_edge_case_and_empty_tables(spark, tmp_path, n_rows):
    folder = write_corpus(
        spark, tmp_path, make_edge_case_documents(spark).limit(n_rows)
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    input_counts = Counter(docs.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, folder)
        assert result_df.dtypes == docs.dtypes
        output_counts = Counter(result_df.collect())
        assert (
            output_counts == input_counts
            if name in ("toxicity", "decontamination")
            else output_counts <= input_counts
        )
        assert bool(output_counts) == bool(input_counts)
    assert corpus_pipeline.shard(spark, docs, folder).count() == input_counts.total()
