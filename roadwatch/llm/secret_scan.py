"""Pattern- and entropy-based secret scanning, using only built-in Spark functions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.spans import find_regex_spans, running, bind_once


class CharacterClass(NamedTuple):
    """A key alphabet, with its window size and entropy threshold in bits per character."""

    name: str
    alphabet: str
    window: int
    min_bits: float


# Each threshold is two to three standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", "0-9A-Fa-f", 24, 3.0),
    CharacterClass("upper_base36", "0-9A-Z", 20, 3.5),
    CharacterClass("lower_base36", "0-9a-z", 20, 3.5),
    CharacterClass("base64", "0-9A-Za-z+/_-", 20, 3.7),
)

# Known high-entropy false positives. Candidates containing a match are skipped.
ALLOW_LIST = (
    # Words, identifiers, paths and numbers: digits only end a segment, and casing is word-like.
    r"^(?:(?:(?:[A-Za-z][a-z]++)++|[A-Z]++|[a-z])?+[0-9]*+(?:[+/_=-]|$))++$",
    # UUIDs, and integrity hashes for packages and scripts.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    # Placeholders and sequential characters.
    r"(?i:example|placeholder|changeme|abcdefgh|0123456789)",
)

# Kinds of secret detected by pattern alone, with no entropy check.
PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_KEY_PATTERN = r"[0-9a-f]{32,}"
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
_FIRST_CODE, _LAST_CODE = ord("+"), ord("z")


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secret_spans``: secrets found anywhere in each text, ordered by start and then by kind.

    Patterns detect password or token assignments, access key ids and long lower-case hex strings.
    In addition, each run of 20 or more key characters is a candidate. It is reported with kind
    ``entropy`` if it has a window that meets the entropy threshold of one of the ``classes``,
    unless a pattern match covers it or an ``allow_list`` regex matches it. These spans also include
    their ``char_class`` and peak entropy in ``bits``. Use
    :func:`roadwatch.llm.spans.redact_spans` to redact the spans.

    Runs as one projection with no shuffle. Null or empty texts have no spans, and rows are scanned
    independently.
    """
    text = F.coalesce("text", F.lit(""))
    assignments = F.filter(
        find_regex_spans(text, _ASSIGNMENT_PATTERN),
        lambda m: F.length(F.regexp_extract(m["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    candidates = find_regex_spans(text, _CANDIDATE_PATTERN)
    if allow_list:
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_pattern)
        )

    def to_spans(matches: Column, rank: int) -> Column:
        def build_span(match: Column) -> Column:
            is_candidate = rank == len(PATTERN_KINDS)
            evidence = _find_high_entropy_class(
                match["value"], classes if is_candidate else ()
            )
            fields = {"start": match["start"], "rank": F.lit(rank), "end": match["end"]}
            return F.struct(
                *(v.alias(k) for k, v in fields.items()), evidence.alias("evidence")
            )

        return F.transform(matches, build_span)

    matches_by_kind = (
        assignments,
        find_regex_spans(text, _ACCESS_KEY_PATTERN),
        find_regex_spans(text, _HEX_KEY_PATTERN),
        candidates,
    )
    *pattern_spans, candidate_spans = (
        to_spans(matches, rank) for rank, matches in enumerate(matches_by_kind)
    )
    entropy_spans = F.filter(candidate_spans, lambda span: span["evidence"].isNotNull())
    sorted_spans = F.sort_array(F.concat(*pattern_spans, entropy_spans))
    return docs.withColumn(
        "secret_spans",
        F.transform(bind_once(sorted_spans, _drop_covered_spans), _resolve_span_kind),
    )


def max_window_entropy(value: Column, window_size: int) -> Column:
    """Return the peak entropy, in bits per character, over sliding windows of key characters.

    A window's entropy is ``log2(n) - sum(c * log2(c)) / n`` over its character counts. Each step
    changes only the counts of the entering and leaving characters, so the sum is updated
    incrementally. Spark copies the counts at every step, so they are packed as bit fields into a
    few 64-bit words.
    """
    terms = [count * math.log2(max(count, 1)) for count in range(window_size + 1)]
    term_deltas = F.lit([after - before for before, after in zip(terms, terms[1:])])
    field_bits = window_size.bit_length()
    fields_per_word = 63 // field_bits

    def get_bit_field(character: Column) -> Column:
        code = F.ascii(character) - _FIRST_CODE
        word_idx = (code / fields_per_word).cast("int")
        shift = code % fields_per_word * field_bits
        increment = F.call_function("shiftleft", F.lit(1).cast("long"), shift)
        return F.struct(
            word_idx.alias("word"), shift.alias("shift"), increment.alias("one")
        )

    def unpack_count(counts: Column, field: Column) -> Column:
        shifted = F.call_function(
            "shiftright", F.get(counts, field["word"]), field["shift"]
        )
        return shifted.bitwiseAND((1 << field_bits) - 1).cast("int")

    def get_increment(word_idx: Column, field: Column) -> Column:
        return F.when(field["word"] == word_idx, field["one"]).otherwise(0)

    def build_state(counts: Column, term_sum: Column, min_sum: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("weight"), min_sum.alias("least")
        )

    def compute_min_sum(fields: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            entering = fields[i]
            leaving = F.get(fields, i - window_size)
            # The optimiser treats a subscript of a literal as non-nullable, even at a null index.
            decrease = F.zeroifnull(
                F.get(term_deltas, unpack_count(acc["counts"], leaving) - 1)
            )
            delta = term_deltas[unpack_count(acc["counts"], entering)] - decrease
            term_sum = acc["weight"] + F.when(entering == leaving, 0.0).otherwise(delta)
            counts = F.transform(
                acc["counts"],
                lambda packed, word_idx: packed
                - get_increment(word_idx, leaving)
                + get_increment(word_idx, entering),
            )
            return build_state(
                counts,
                term_sum,
                F.least(acc["least"], F.when(i >= window_size - 1, term_sum)),
            )

        n_words = (_LAST_CODE - _FIRST_CODE) // fields_per_word + 1
        zero_counts = F.array_repeat(F.lit(0), n_words).cast("array<long>")
        initial_state = build_state(zero_counts, F.lit(0.0), F.lit(terms[window_size]))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(fields) - 1), initial_state, slide_window
        )["least"]

    fields = F.transform(F.split(value, ""), get_bit_field)
    return math.log2(window_size) - bind_once(fields, compute_min_sum) / window_size


def _find_high_entropy_class(
    candidate: Column, classes: Sequence[CharacterClass]
) -> Column:
    """Return the first class whose threshold the candidate meets and its peak entropy, or null."""

    def evaluate_class(char_class: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(f"[{char_class.alphabet}]{{{char_class.window},}}"), 0
        )
        max_entropy = F.array_max(
            F.transform(runs, lambda run: max_window_entropy(run, char_class.window))
        )
        name = F.lit(char_class.name).alias("char_class")
        return bind_once(
            max_entropy,
            lambda bits: F.when(
                bits >= char_class.min_bits, F.struct(name, bits.alias("bits"))
            ),
        )

    typed_null = F.lit(None).cast("struct<char_class: string, bits: double>")
    return F.coalesce(*map(evaluate_class, classes), typed_null)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop entropy spans that are contained in a pattern span."""
    return bind_once(
        running(spans["end"], F.greatest),
        lambda max_ends: F.filter(
            spans,
            lambda span, i: span["evidence"].isNull() | (span["end"] > max_ends[i]),
        ),
    )


def _resolve_span_kind(span: Column) -> Column:
    return F.struct(
        F.lit([*PATTERN_KINDS, ENTROPY_KIND])[span["rank"]].alias("kind"),
        *(span[name].alias(name) for name in ("start", "end")),
        *(span["evidence"][name].alias(name) for name in ("char_class", "bits")),
    )
