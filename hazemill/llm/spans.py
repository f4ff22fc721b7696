"""Column expressions that find and replace spans of text.

A span is a struct with a `start` and an exclusive `end`, both zero-based code point offsets. Running
time is nearly linear in the text length, regardless of the number of spans.
"""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of `pattern`, scanning from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan, such as a running sum or maximum, in O(log n) passes."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: F.when(
                i >= stride, combine(totals[i - stride], total)
            ).otherwise(total),
        )

    def scan(items: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1)))
        return F.aggregate(
            F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def find_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of every match. `pattern` must not match the empty string."""

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = prefix_scan(segment_lengths, lambda acc, x: acc + x)
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    return let(extract_matches(text, pattern), locate_matches)


def encode_fixed_width(text: Column) -> Column:
    """Encode text at four bytes per code point, so `slice_fixed_width` can seek to any offset without scanning."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the substring between two offsets of an `encode_fixed_width` value, clamped to its bounds."""
    start = F.greatest(start, F.lit(0))
    slice_bytes = F.substring(
        encoded, 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
    )
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")


def running_max_end(spans: Column) -> Column:
    """Return the maximum `end` of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _newly_covered_length(span: Column, reached: Column) -> Column:
    return F.greatest(span["end"] - F.greatest(span["start"], reached), F.lit(0))


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span. `spans` must be sorted by start."""
    lengths = let(
        spans,
        lambda bound_spans: F.zip_with(
            bound_spans, running_max_end(bound_spans), _newly_covered_length
        ),
    )
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _rewrite_spans(
    text: Column, spans: Column, render_span: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span with `render_span(span, reached)`, where `reached` is the maximum end of earlier spans."""

    def join_segments(encoded: Column, bound_spans: Column) -> Column:
        def build_segment(span: Column, reached: Column) -> Column:
            segment = F.concat(
                slice_fixed_width(encoded, reached, span["start"]),
                render_span(span, reached),
            )
            return F.when(
                span.isNull(), slice_fixed_width(encoded, reached, F.length(text))
            ).otherwise(segment)

        return F.array_join(
            F.zip_with(bound_spans, running_max_end(bound_spans), build_segment), ""
        )

    def rewrite(bound_spans: Column) -> Column:
        return F.when(
            F.size(bound_spans) > 0,
            let(
                encode_fixed_width(text),
                lambda encoded: join_segments(encoded, bound_spans),
            ),
        ).otherwise(text)

    return let(spans, rewrite)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, which must be sorted by start. Overlapping spans share the first span's replacement."""

    def render_span(span: Column, reached: Column) -> Column:
        return F.when(span["start"] >= reached, replacement(span)).otherwise("")

    return _rewrite_spans(text, spans, render_span)


def blank_spans(text: Column, spans: Column) -> Column:
    """Overwrite `spans`, which must be sorted by start, with spaces, preserving all character offsets."""
    return _rewrite_spans(
        text,
        spans,
        lambda span, reached: F.repeat(
            F.lit(" "), _newly_covered_length(span, reached)
        ),
    )
