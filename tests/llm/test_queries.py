"""Test the reports on a sample corpus against SQL and Python reference implementations."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadwatch.llm import queries
from roadwatch.llm.corpus import read_corpus_table, get_tokenizer_path
from roadwatch.llm.pii_patterns import KINDS
from roadwatch.plain_sql import load_sql
from tests.llm.support import collect_sorted_by_id
from tests.llm.test_pii import reference_pattern_spans
from tests.llm.test_secret_scan import brute_force as plain_secret_spans
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def texts(spark, medium_data):
    return [
        row.text for row in collect_sorted_by_id(read_corpus_table(spark, medium_data))
    ]


@pytest.mark.parametrize(
    "report", [queries.contamination_report, queries.near_duplicate_report]
)
def test_matches_reference_sql(spark, medium_data, report):
    assert assert_matches_sql(
        report(spark, medium_data), medium_data, load_sql(report.__name__)
    )


def plain_pii_spans(text):
    return [
        (KINDS[kind], start, end)
        for start, kind, end in sorted(reference_pattern_spans(text))
    ]


@pytest.mark.parametrize(
    "report, find",
    [
        (queries.pii_report, plain_pii_spans),
        (queries.secret_report, plain_secret_spans),
    ],
)
def test_digests_match_pattern_spans_and_prose_is_not_flagged(
    spark, medium_data, texts, report, find
):
    assert any(map(find, texts))
    for text, row in zip(
        texts, collect_sorted_by_id(report(spark, medium_data)), strict=True
    ):
        expected_spans = ["{}:{}:{}".format(*span) for span in find(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert sum(row[1:-2]) == len(expected_spans) and set(expected_spans) <= set(
            row.spans.split(",")
        )
        assert row.spans == "" or any(map(str.isdigit, text))


def test_token_shards_match_reference_token_ids_in_order(spark, medium_data, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    offset = 0
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.token_shard_report(spark, medium_data)),
        strict=True,
    ):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert row[1:] == (offset, len(token_ids), zlib.crc32(token_ids))
        offset += len(token_ids)
