"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import frame

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Every operator must handle null, blank, control and multibyte characters, and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\x00 \x1f\x7f",
    "\ufeffÉcole\u00a0naïve e\u0301 東京 🙂🙂 ΟΔΟΣ İ\u2028ß\u0085x",
    "x" * 20_000,
]

# Column names that may collide with an operator's temporary columns or its output columns.
INTERNAL_COLUMN_NAMES = [
    "_fields",
    "_FOUND",
    "_group",
    "_lane",
    "_place",
    "count",
    "row",
    "rest",
    "a.b",
]
CONFLICTING_COLUMN_NAMES = [
    "n_words",
    "score",
    "slot",
    "block",
    "size",
    "pii_spans",
    "secret_spans",
]


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame, defaulting to sequential ids from 0 and a single source."""
    ids = range(len(texts)) if ids is None else ids
    rows = [
        (
            doc_id,
            text,
            None if text is None else "en",
            source,
            None if text is None else len(text),
        )
        for doc_id, text, source in zip(
            ids, texts, sources or ["web"] * len(texts), strict=True
        )
    ]
    # Without coalesce, Spark evaluates projections on a local relation unoptimised, during planning.
    return frame(spark, rows, DOCUMENT_SCHEMA).coalesce(4)


def make_random_text(seed, n_words, vocab_size=100_000):
    """Generate a reproducible string of ``n_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def collect_sorted_by_id(df):
    """Collect a DataFrame's rows, sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def make_edge_case_documents(spark):
    """Build documents with edge-case texts, nulls, duplicate rows and ids, and conflicting columns."""
    texts = [
        *EDGE_CASE_TEXTS,
        "twice over",
        "twice over",
        "same id",
        make_random_text(0, 30_000),
        "no id",
        None,
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 10, 10, 10, -(2**63), None, None]
    docs = documents(spark, texts, ids, ["web", None, "books"] * 4)
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES + CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )
