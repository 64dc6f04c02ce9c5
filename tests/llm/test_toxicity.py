"""Block-max search is exact, and nearest-neighbour voting predicts held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadwatch.llm.block_max import BlockMaxIndex
from roadwatch.llm.corpus import read_corpus_table
from roadwatch.llm.queries import toxicity_report
from roadwatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_random_text,
)
from tests.support import frame

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize("k", [1, 7, 500])
def test_index_matches_brute_force_dot_product_search(k):
    rng = np.random.default_rng(k)
    # Integer weights produce many ties.
    vectors = rng.integers(1, 5, (400, 30)) * (rng.random((400, 30)) < 0.1) * 1.0
    _, terms = np.nonzero(vectors)
    index = BlockMaxIndex(
        terms, vectors[vectors > 0], np.count_nonzero(vectors, 1), block_size=4
    )
    for query in vectors[:100]:
        scores = vectors @ query
        expected_ids = [n for n in np.argsort(-scores, kind="stable")[:k] if scores[n]]
        actual_ids, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert list(actual_ids) == expected_ids
        assert list(actual_scores) == list(scores[expected_ids])


def test_held_out_scores_are_accurate_and_calibrated(spark, large_data):
    labels = read_corpus_table(spark, large_data, "labels")
    rows = (
        toxicity_report(spark, large_data)
        .filter("held_out")
        .join(labels, "doc_id")
        .toArrow()
    )
    toxic, predicted, score = (
        rows[name].to_numpy() for name in ("toxic", "predicted", "score")
    )
    assert predicted[toxic == 1].mean() > 0.85
    assert predicted[toxic == 0].mean() < 0.005
    assert np.mean((score - toxic) ** 2) < 0.015
    assert abs(score.mean() - toxic.mean()) < 0.01


def test_score_depends_only_on_text_and_evidence_lists_similar_examples(spark):
    # "Grobnak" is an insult made up for the test.
    texts = [
        make_random_text(n, 40, 200) + " grobnak" * (n % 4 == 0) for n in range(80)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts), frame(spark, labels, LABEL_SCHEMA), max_examples=60
    )
    toxic_text = make_random_text(1, 60, 200) + " GROBNAKS!"
    test_df = documents(
        spark, [toxic_text, toxic_text, make_random_text(2, 60, 200), *EDGE_CASE_TEXTS]
    )
    first, second, *clean_rows = collect_sorted_by_id(
        score_toxicity(test_df.withColumn("lang", F.col("doc_id")), model)
    )
    assert first.score == second.score > 0.9
    assert first.evidence[0].doc_id % 4 == 0 and first.evidence[0].toxic == 1
    assert all(0 <= row.score < 0.1 for row in clean_rows)


def test_learns_rare_insult_among_thousands_of_more_frequent_terms(spark):
    # All insults are made up for the test. The common ones yield 2,400 terms, including stems.
    common_insults = " ".join(f"z{n:03}blarg" for n in range(600))
    insults = [common_insults] * 20 + ["grobnak"] * 16 + [""] * 264
    texts = [
        f"{make_random_text(n, 40, 200)} {insult}" for n, insult in enumerate(insults)
    ]
    labels = frame(spark, [(n, int(n < 36)) for n in range(300)], LABEL_SCHEMA)
    model = fit_toxicity(documents(spark, texts), labels)
    test_df = documents(
        spark,
        [make_random_text(300, 39, 200) + " grobnak", make_random_text(301, 40, 200)],
    )
    toxic_row, clean_row = collect_sorted_by_id(score_toxicity(test_df, model))
    assert clean_row.score < 0.1 and toxic_row.score > 0.9
    assert len(model.vocabulary) > 2400


def test_empty_labels_give_neutral_score_and_no_evidence(spark):
    docs = documents(spark, ["some words", None])
    scored = score_toxicity(docs, fit_toxicity(docs, frame(spark, [], LABEL_SCHEMA)))
    assert [(row.score, row.evidence) for row in scored.collect()] == [(0.5, [])] * 2
