"""Column expressions for finding, formatting and redacting text spans.

A span is a struct with a ``start`` and an exclusive ``end`` in code points, and usually a ``kind``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 128


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the running totals (prefix scan) of an integer array.

    Appending to an array copies it, so the totals are accumulated in small blocks.
    """

    def append_total(totals: Column, value: Column) -> Column:
        return F.concat(totals, F.array(combine(F.element_at(totals, -1), value)))

    def scan(array: Column) -> Column:
        def append_block(totals: Column, block_start: Column) -> Column:
            block = F.aggregate(
                F.slice(array, block_start, _SCAN_BLOCK),
                F.slice(totals, -1, 1),
                append_total,
            )
            return F.concat(totals, F.slice(block, 2, _SCAN_BLOCK))

        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK))
        return F.aggregate(
            block_starts, F.array(F.lit(0)).cast("array<int>"), append_block
        )

    return bind_once(values, scan)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as spans with their ``value``."""

    def build_span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.slice(
            running(segment_lengths, lambda acc, length: acc + length),
            2,
            F.size(matches),
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span of a text with ``<KIND>``. Spans must be sorted by start.

    Overlapping spans share the placeholder of the first. A null text stays null.
    """

    # A fixed-width encoding allows slicing without scanning the preceding text. The leading
    # space stops the decoder from treating the slice's first character as a byte order mark.
    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        slice_bytes = F.substring(
            utf32, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
        )
        return F.substr(
            F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), slice_bytes), "UTF-32"),
            F.lit(2),
        )

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            preceding_text = slice_utf32(utf32, max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index], F.concat(preceding_text, placeholder)
            )

        trailing_text = slice_utf32(utf32, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_segment), ""), trailing_text
        )

    redacted = bind_once(
        F.encode(F.make_valid_utf8(text), "UTF-32"),
        lambda utf32: bind_once(
            running(spans["end"], F.greatest),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
