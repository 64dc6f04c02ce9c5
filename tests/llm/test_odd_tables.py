"""Test every operator on nulls, duplicate rows, empty tables and conflicting column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadwatch.llm.corpus import get_tokenizer_path
from roadwatch.llm.decontamination import find_contamination
from roadwatch.llm.jaccard import jaccard_components
from roadwatch.llm.mixing import compute_capped_weights, mix_sources
from roadwatch.llm.pii import (
    find_pii,
    fit_pii_tagger,
    generate_weak_labels,
    sample_training_docs,
)
from roadwatch.llm.repetition import judge_quality
from roadwatch.llm.secret_scan import find_secrets
from roadwatch.llm.sharding import assign_shards
from roadwatch.llm.token_counts import count_tokens
from roadwatch.llm.token_shards import TokenShards
from roadwatch.llm.toxicity import fit_toxicity, score_toxicity
from roadwatch.sources.workspace import new_folder_path
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    INTERNAL_COLUMN_NAMES,
    make_edge_case_documents,
)


def as_token_shards(docs):
    output_dir = new_folder_path(docs.sparkSession, "tokens")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    return TokenShards.write(docs, output_dir, tokenizer_path, end_id=2).documents()


def make_labels(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))


COLUMN_ADDING_OPERATORS = {
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", docs.doc_id)
    ),
    "pii": lambda docs: find_pii(
        docs,
        fit_pii_tagger(generate_weak_labels(sample_training_docs(docs)), n_steps=5),
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "token counts": lambda docs: count_tokens(docs, {"x": -1.0}),
    "sharding": lambda docs: assign_shards(docs, ["source", "n_chars"], n_shards=3),
    "secrets": find_secrets,
    "quality": judge_quality,
    "mixing": lambda docs: mix_sources(docs, compute_capped_weights(docs)),
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "token shards": as_token_shards,
    "components": jaccard_components,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_each_input_row_exactly_once(spark, name):
    docs = make_edge_case_documents(spark)
    result_df = OPERATORS[name](docs)
    rows = result_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    if name in COLUMN_ADDING_OPERATORS:
        assert all(
            row[column] == "mine" for row in rows for column in INTERNAL_COLUMN_NAMES
        )
        assert any(rows[0][column] != "mine" for column in CONFLICTING_COLUMN_NAMES)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name, tmp_path):
    make_edge_case_documents(spark).limit(0).write.parquet(str(tmp_path / "empty"))
    assert OPERATORS[name](spark.read.parquet(str(tmp_path / "empty"))).collect() == []
