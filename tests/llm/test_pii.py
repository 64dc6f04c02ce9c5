"""Test LSTM-CRF numerics and PII detection on unseen texts. All personal data is synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadwatch.llm.lstm_crf import LstmCrf
from roadwatch.llm.pii import (
    find_pii,
    fit_pii_tagger,
    generate_weak_labels,
    reconcile_spans,
)
from roadwatch.llm.pii_patterns import Span, find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_random_text,
)
from tests.support import frame

LABELLED_SCHEMA = (
    "text STRING, pii_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
)


def test_gradients_match_finite_differences():
    model = LstmCrf(n_symbols=5, n_kinds=2, width=3, embedding=2)
    model.weights = {
        name: value.astype(float) + 0.1 for name, value in model.weights.items()
    }
    symbols = np.random.default_rng(0).integers(5, size=(6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 3], [4, 4, 1, 0, 0, 0]]).T
    _, gradients = model.loss_and_gradients(symbols, tags)
    for name, weights in model.weights.items():
        for idx in np.ndindex(weights.shape):
            losses = []
            for step in (1e-5, -2e-5, 1e-5):
                weights[idx] += step
                losses.append(model.loss_and_gradients(symbols, tags)[0])
            assert gradients[name][idx] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-5
            )


def test_decode_returns_most_likely_tag_sequence():
    model = LstmCrf(n_symbols=5, n_kinds=1, width=3, embedding=2)
    rng = np.random.default_rng(3)
    model.weights = {
        name: rng.normal(size=w.shape) for name, w in model.weights.items()
    }
    symbols = rng.integers(5, size=(4, 12))
    tag_sequences = list(product(range(3), repeat=4))
    for outside_bias in range(-2, 5):
        model.weights["bias"][0] = outside_bias
        window_indices, tags, _ = model.decode(symbols)
        decoded = np.zeros_like(symbols)
        decoded[:, window_indices] = tags
        for window, predicted_tags in zip(symbols.T, decoded.T):
            losses = [
                model.loss_and_gradients(np.c_[window], np.c_[t,])[0]
                for t in tag_sequences
            ]
            assert tuple(predicted_tags) == tag_sequences[np.argmin(losses)]


def test_reconcile_merges_partial_spans_and_selects_best_disjoint_set():
    partial_spans = [(Span(0, 0, 30), 9.0), (Span(20, 0, 60), 2.0)]
    conflicting_spans = [
        (Span(70, 1, 80), 6.0),
        (Span(75, 2, 90), 10.0),
        (Span(80, 3, 95), 5.0),
    ]
    selected_spans = reconcile_spans(
        [*conflicting_spans, (Span(99, 1, 110), 1.0), *partial_spans], min_gain=4
    )
    assert selected_spans == [Span(0, 0, 60), Span(70, 1, 80), Span(80, 3, 95)]


def reference_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.sub("[^0-9]", "", match)]

    def passes_luhn(match):
        doubled = (
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+){3}": lambda match: max(map(int, match.split("."))) <= 255,
        r"[0-9]([ -]?[0-9])+": lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(match),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda match: 9 <= len(extract_digits(match)) <= 15,
    }
    return [
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@b.c",
    "@",
    ".",
    "1.2.",
    "255",
    "256",
    "0",
    "4242 4242",
    "+1",
    *"-( \né٣",
]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_linear_time_patterns_match_reference(text):
    assert find_pattern_spans(text) == sorted(reference_pattern_spans(text))


def make_labelled_text(seed, n_words):
    """Generate a text and its PII spans, including non-PII numbers as negative examples."""
    rng, text, spans = random.Random(seed), "", []

    def fill_template(template):
        alphabets = {"9": "0123456789", "a": "ehnorst"}
        return re.sub("[9a]", lambda match: rng.choice(alphabets[match[0]]), template)

    templates = {
        "email": "aaaa.aaa@aaaaa.test",
        "card": "9999-9999-9999-9999",
        # With twelve digits, one in ten numbers would pass the Luhn check and also match as a card.
        "phone": "+44 99 999 9999",
        "badge": "ID/99999/aa",
    }
    for _ in range(n_words):
        if rng.random() < 0.04:
            kind = rng.choice(list(templates))
            spans.append((kind, len(text), len(text) + len(templates[kind])))
            text += fill_template(templates[kind]) + " "
        else:
            # Avoid bare numbers: even the regex would treat one as part of a preceding phone number.
            non_pii_templates = ["in 9999", "v9.9", "aé."]
            text += (
                fill_template(
                    rng.choice(["a" * rng.randint(1, 9)] * 9 + non_pii_templates)
                )
                + " "
            )
    return text, spans


@pytest.fixture(scope="module")
def tagger(spark):
    labelled_rows = [
        *(make_labelled_text(seed, 100) for seed in range(100)),
        (None, None),
        ("no spans", None),
    ]
    return fit_pii_tagger(
        frame(spark, labelled_rows, LABELLED_SCHEMA), extra_kinds=["badge"]
    )


def test_detects_exact_spans_in_unseen_multi_window_texts(spark, tagger):
    texts, spans = zip(
        *(make_labelled_text(-seed, 30 * seed) for seed in range(101, 106))
    )
    rows = collect_sorted_by_id(find_pii(documents(spark, texts), tagger))
    expected = {
        (doc_id, *span) for doc_id, doc_spans in enumerate(spans) for span in doc_spans
    }
    actual = {(row.doc_id, *span[:3]) for row in rows for span in row.pii_spans}
    assert len(actual & expected) > 0.97 * len(actual | expected)
    learned_kinds = {
        span.kind for row in rows for span in row.pii_spans if span.learned
    }
    assert learned_kinds >= {"badge", "card"}


def test_preserves_pattern_spans_in_edge_case_texts(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "🙂 at 10.0.0.1",
        "1.2.3." + "0" * 5000,
        "a" * 50_000 + "@",
    ]
    for text, row in zip(
        texts, collect_sorted_by_id(find_pii(documents(spark, texts), tagger))
    ):
        pattern_spans = [
            (span.start, span.end) for span in row.pii_spans if not span.learned
        ]
        assert pattern_spans == [
            (span.start, span.end) for span in find_pattern_spans(text or "")
        ]
        assert all(0 <= span.start < span.end <= len(text) for span in row.pii_spans)


def test_weak_labels_include_candidates_that_fail_validation(spark):
    [row] = generate_weak_labels(
        documents(spark, ["zoé@mail.test 1234567812345678 v2.0"])
    ).collect()
    assert [span[:3] for span in row.pii_spans] == [("email", 0, 13), ("card", 14, 30)]


def test_long_document_does_not_dominate_training_sample(spark):
    # The IP and email addresses are synthetic.
    access_log = "\n".join(
        f"GET /{n} from 10.1.{n // 250}.{n % 250} ok" for n in range(30_000)
    )
    email_texts = [
        f"{make_random_text(n, 12)} write to {make_random_text(-n, 1)}@example.org {make_random_text(n, 5)}"
        for n in range(61)
    ]
    labelled_df = generate_weak_labels(
        documents(spark, [access_log, *email_texts[:-1]])
    )
    tagger = fit_pii_tagger(labelled_df, max_snippets=200)
    [[span]] = tagger.tag(email_texts[-1:])
    assert (
        email_texts[-1][span.start : span.end]
        == f"{make_random_text(-60, 1)}@example.org"
    )
