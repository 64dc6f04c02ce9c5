"""PII detection using regex patterns and a character-level LSTM-CRF."""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from roadwatch.llm.columns import apply_text_udf, with_struct_fields
from roadwatch.llm.lstm_crf import LstmCrf
from roadwatch.llm.pii_patterns import (
    PREFILTER_PATTERN,
    KINDS,
    Span,
    find_pattern_spans,
)
from roadwatch.sources.workspace import checkpoint_to_table, short_lived_checkpoints

# Each window predicts spans for its core. The margins overlap adjacent cores to provide context.
_CORE, _MARGIN = 216, 20
_WINDOWS_PER_BATCH = 384
_TEXT_BYTES_PER_BATCH = 1 << 20

# Training uses random crops of snippets extracted around the labelled spans.
_SNIPPET, _CROP, _BATCH = 144, 80, 48
# Training has converged if the loss over this many batches is at most this many nats per crop.
_TRIAL_BATCHES, _GOOD_LOSS = 8, 0.5

# Symbol 0 is padding and symbol 128 is any non-ASCII character. All digits map to one symbol.
_N_SYMBOLS = 129
_SYMBOL_TRANSLATION = bytes.maketrans(b"\x00123456789", b"\x01000000000")

_SPANS_SCHEMA = (
    "pii_spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT, learned: BOOLEAN>>"
)
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "learned": pa.bool_()}
)


class PiiTagger:
    """A trained LSTM-CRF that reports spans with a log-odds gain of at least ``min_gain``."""

    def __init__(self, network: LstmCrf, kinds: Sequence[str], min_gain: float):
        self._network = network
        self.kinds = tuple(kinds)
        self._min_gain = min_gain

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict non-overlapping spans over the full length of each text."""
        n_windows = np.array([-(-len(text) // _CORE) for text in texts], np.int64)
        text_indices = list_parent_indices(n_windows)
        window_starts = _CORE * concat_ranges(0, n_windows) - _MARGIN
        text_offsets = lengths_to_offsets(_CORE * n_windows + _MARGIN) + _MARGIN
        padded = np.zeros(text_offsets[-1] + _CORE + _MARGIN, np.uint8)
        for offset, text in zip(text_offsets.tolist(), texts):
            padded[offset : offset + len(text)] = _encode_symbols(text)
        windows = sliding_window_view(padded, _CORE + 2 * _MARGIN)[
            text_offsets[text_indices] + window_starts
        ]

        candidates = defaultdict(list)
        for batch_start in range(0, len(windows), _WINDOWS_PER_BATCH):
            tagged_indices, tags, gains = self._network.decode(
                windows[batch_start : batch_start + _WINDOWS_PER_BATCH].T
            )
            for window_idx, window_tags, window_gains in zip(
                tagged_indices + batch_start, tags.T, gains.T
            ):
                text_idx, window_start = text_indices[window_idx], int(
                    window_starts[window_idx]
                )
                for (start, kind, end), gain in _extract_core_spans(
                    window_tags, window_gains
                ):
                    span = Span(
                        max(window_start + start, 0),
                        kind,
                        min(window_start + end, len(texts[text_idx])),
                    )
                    if span.start < span.end:
                        candidates[text_idx].append((span, gain))
        return [
            reconcile_spans(candidates[text_idx], self._min_gain)
            for text_idx in range(len(texts))
        ]

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return all pattern matches, plus the predicted spans not contained in one."""
        rows = []
        for pattern_spans, model_spans in zip(
            _match_patterns(texts), self.tag(texts.to_pylist())
        ):
            starts = [span.start for span in pattern_spans]
            max_ends = [0, *accumulate((span.end for span in pattern_spans), max)]
            uncovered = [
                span
                for span in model_spans
                if span.end > max_ends[bisect_right(starts, span.start)]
            ]
            spans = sorted(
                [(span, False) for span in pattern_spans]
                + [(span, True) for span in uncovered]
            )
            rows.append(
                [
                    (self.kinds[s.kind], s.start, s.end, is_learned)
                    for s, is_learned in spans
                ]
            )
        return to_struct_array(pii_spans=pa.array(rows, pa.list_(_SPAN_TYPE)))


def generate_weak_labels(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans`` from loose pattern matches, as weak labels for unlabelled documents.

    These include mistyped card numbers and non-ASCII email local parts, which strict patterns miss.
    """

    def label_batch(texts: pa.Array) -> pa.StructArray:
        spans_per_text = _match_patterns(texts, loose=True)
        rows = [
            [(KINDS[s.kind], s.start, s.end, False) for s in spans]
            for spans in spans_per_text
        ]
        return to_struct_array(pii_spans=pa.array(rows, pa.list_(_SPAN_TYPE)))

    return with_struct_fields(docs, apply_text_udf(label_batch, _SPANS_SCHEMA))


def sample_training_docs(docs: DataFrame, n_docs: int = 20_000) -> DataFrame:
    """Sample about ``n_docs`` documents by text hash, or all if there are at most that many."""
    return docs.filter(F.pmod(F.xxhash64("text"), max(docs.count(), 1)) < n_docs)


def fit_pii_tagger(
    labelled_docs: DataFrame,
    extra_kinds: Sequence[str] = (),
    max_snippets: int = 8_000,
    n_steps: int = 400,
    width: int = 8,
    min_gain: float = 4.0,
    seed: int = 0,
    max_spans_per_text: int = 64,
    max_attempts: int = 3,
) -> PiiTagger:
    """Train a tagger on texts with fully labelled ``pii_spans`` (``kind``, ``start``, ``end``).

    The network has ``width`` hidden units per direction. It learns the built-in kinds and any
    ``extra_kinds``, such as names, from at most ``max_snippets`` snippets sampled by hash: half
    with spans and half without. Each text contributes snippets around at most
    ``max_spans_per_text`` evenly spaced spans, so that a single server log cannot dominate the
    training set.

    A network this small occasionally converges to a poor local optimum. While the loss stays high,
    training restarts with new initial weights, up to ``max_attempts`` runs in total, and the
    network with the lowest loss is kept.

    Null texts and spans of other kinds are ignored, and null ``pii_spans`` are treated as empty.
    With no labelled spans, the tagger learns to predict none.
    """
    kinds = (*KINDS, *extra_kinds)
    with short_lived_checkpoints(labelled_docs.sparkSession):
        snippets = checkpoint_to_table(
            _extract_snippets(labelled_docs, kinds, max_spans_per_text)
        )
        shuffled = snippets.orderBy(F.xxhash64("snippet"), *snippets.columns)
        has_spans = F.size("spans") > 0
        samples = [
            shuffled.filter(condition).limit(max_snippets // 2)
            for condition in (has_spans, ~has_spans)
        ]
        pools = [_encode_snippets(sample.collect(), kinds) for sample in samples]

    rng = np.random.default_rng(seed)

    def sample_crops(pool: np.ndarray) -> np.ndarray:
        rows = rng.integers(pool.shape[1], size=_BATCH // 2)
        crop_starts = rng.integers(_SNIPPET - _CROP + 1, size=_BATCH // 2)
        return pool[:, rows, crop_starts + np.arange(_CROP)[:, None]]

    batches = (np.concatenate(list(map(sample_crops, pools)), axis=2) for _ in count())
    eval_batch = np.concatenate(list(islice(batches, _TRIAL_BATCHES)), axis=2)
    losses = {}
    for attempt in range(max_attempts):
        network = LstmCrf(
            _N_SYMBOLS, len(kinds), width, embedding=6, seed=seed + attempt
        )
        network.fit(batches, np.linspace(0.04, 0.002, n_steps))
        losses[network], _ = network.loss_and_gradients(*eval_batch)
        if losses[network] <= _GOOD_LOSS:
            break
    return PiiTagger(min(losses, key=losses.get), kinds, min_gain)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``pii_spans``: the PII found anywhere in each text, ordered by start and then by kind.

    Every validated pattern match is a span. The network also tags the full text, and its spans are
    added as ``learned`` unless a pattern match covers them. Use
    :func:`roadwatch.llm.spans.redact_spans` to redact the spans. Runs in one scan with no shuffle.
    Null or empty texts have no spans, and rows are tagged independently.
    """
    return with_struct_fields(
        docs, apply_text_udf(tagger.find, _SPANS_SCHEMA, _TEXT_BYTES_PER_BATCH)
    )


def reconcile_spans(
    candidates: Sequence[tuple[Span, float]], min_gain: float
) -> list[Span]:
    """Resolve the (span, gain) candidates from all windows of a text into non-overlapping spans.

    Overlapping spans of the same kind are merged, keeping the highest gain. Weighted interval
    scheduling then selects the disjoint spans with the greatest total gain.
    """
    merged = []
    for span, gain in sorted(
        candidates, key=lambda candidate: (candidate[0].kind, candidate[0])
    ):
        if (
            merged
            and merged[-1][0].kind == span.kind
            and span.start < merged[-1][0].end
        ):
            prev_span, prev_gain = merged.pop()
            span, gain = prev_span._replace(end=max(prev_span.end, span.end)), max(
                gain, prev_gain
            )
        merged.append((span, gain))

    merged = sorted((span.end, span, gain) for span, gain in merged if gain >= min_gain)
    ends = [end for end, _, _ in merged]
    best_totals = [0.0]
    for _, span, gain in merged:
        best_totals.append(
            max(best_totals[-1], best_totals[bisect_right(ends, span.start)] + gain)
        )
    selected, n_remaining = [], len(merged)
    while n_remaining:
        if best_totals[n_remaining] > best_totals[n_remaining - 1]:
            selected.append(merged[n_remaining - 1][1])
            n_remaining = bisect_right(ends, selected[-1].start)
        else:
            n_remaining -= 1
    return selected[::-1]


def _encode_symbols(text: str) -> np.ndarray:
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _N_SYMBOLS - 1)
    return np.frombuffer(
        codes.astype(np.uint8).tobytes().translate(_SYMBOL_TRANSLATION), np.uint8
    )


def _match_patterns(texts: pa.Array, loose: bool = False) -> list[list[Span]]:
    passes_prefilter = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return [
        find_pattern_spans(texts[text_idx].as_py(), loose) if may_match else []
        for text_idx, may_match in enumerate(passes_prefilter)
    ]


def _extract_core_spans(
    tags: np.ndarray, gains: np.ndarray
) -> Iterator[tuple[Span, float]]:
    """Yield each span that overlaps the window's core, along with its gain."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero(
        (np.diff(kinds, prepend=-1) != 0) | (tags % 2 == 1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(tags)]):
        if kinds[start] and end > _MARGIN and start < _MARGIN + _CORE:
            yield Span(start, int(kinds[start]) - 1, end), float(gains[start:end].sum())


def _extract_snippets(
    labelled_docs: DataFrame, kinds: Sequence[str], max_spans: int
) -> DataFrame:
    """Extract distinct snippets with their left padding and snippet-relative spans.

    Snippets are centred on up to ``max_spans`` spans, on a random position, and on the text's last
    digit, since non-PII numbers are the most useful negative examples.
    """
    spans = F.filter(
        F.coalesce("pii_spans", F.array()), lambda span: span["kind"].isin(*kinds)
    )
    texts = labelled_docs.filter(F.length("text") > 0).select(
        "text", spans.alias("spans")
    )
    length = F.length("text")
    snippet_start = F.col("first")
    last_digit_pos = length - F.nullif(
        F.regexp_instr(F.reverse("text"), F.lit("[0-9]")), F.lit(0)
    )
    extra_centres = F.array_compact(
        F.array(F.pmod(F.hash("text"), length), last_digit_pos)
    )
    sampled_spans = F.filter(
        "spans", lambda _, i: i % F.ceil(F.size("spans") / max_spans) == 0
    )
    span_centres = F.transform(
        sampled_spans, lambda span: F.shiftright(span["start"] + span["end"], 1)
    )
    snippet_starts = F.transform(
        F.concat(span_centres, extra_centres), lambda centre: centre - _SNIPPET // 2
    )

    def to_relative_span(span):
        offsets = (
            (span[name] - snippet_start).alias(name) for name in ("start", "end")
        )
        return F.struct(span["kind"].alias("kind"), *offsets)

    padding = F.greatest(-snippet_start, F.lit(0))
    overlapping = F.filter(
        "spans",
        lambda s: (s["end"] > snippet_start) & (s["start"] < snippet_start + _SNIPPET),
    )
    snippets = texts.select("*", F.explode(snippet_starts).alias("first")).select(
        F.substring("text", snippet_start + padding + 1, _SNIPPET - padding).alias(
            "snippet"
        ),
        padding.alias("padding"),
        F.transform(overlapping, to_relative_span).alias("spans"),
    )
    return snippets.distinct()


def _encode_snippets(snippets: Sequence, kinds: Sequence[str]) -> np.ndarray:
    """Encode snippets as symbols and BIO tags, appending one all-padding snippet."""
    pool = np.zeros((2, len(snippets) + 1, _SNIPPET), np.uint8)
    for (text, padding, spans), symbols, tags in zip(snippets, *pool):
        symbols[padding : padding + len(text)] = _encode_symbols(text)
        for kind, start, end in spans:
            tags[max(start, 0) : end] = 2 * kinds.index(kind) + 2
            if 0 <= start < end:
                tags[start] -= 1
    return pool
