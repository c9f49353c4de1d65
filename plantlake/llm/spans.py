"""Find and replace text spans within a row using built-in Spark functions.

Offsets are zero-based code point positions with exclusive ends. Runtime scales with text length
and stays subquadratic regardless of the number of spans.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 32


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of passes."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(value: Column, index: Column) -> Column:
            return F.when(index < stride, value).otherwise(
                combine(value, acc[index - stride])
            )

        return F.transform(acc, combine_at_stride)

    def scan(values: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return let(values, scan)


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches, or null if there are none. Each has
    ``start``, ``end``, ``value`` and short ``before``/``after`` context up to adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.substring(gaps[index], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                F.substring(gaps[index + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def disjoint_edits(spans: Column, replacement: Callable[[Column], Column]) -> Column:
    """Convert sorted ``spans`` into non-overlapping edits (``start``, ``end``, ``replacement``).

    If a span starts inside an earlier one, its uncovered remainder is deleted without replacement.
    """

    def build_edits(spans: Column, max_ends: Column) -> Column:
        def build_edit(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            new_text = F.when(span.start >= previous_end, replacement(span)).otherwise(
                ""
            )
            start = F.greatest(span.start, previous_end)
            return F.struct(
                start.alias("start"),
                max_ends[index].alias("end"),
                new_text.alias("replacement"),
            )

        return F.transform(spans, build_edit)

    return let(
        spans,
        lambda sorted_spans: let(
            prefix_scan(sorted_spans.end, F.greatest),
            lambda max_ends: build_edits(sorted_spans, max_ends),
        ),
    )


def apply_edits(text: Column, edits: Column) -> Column:
    """Apply sorted, non-overlapping edits to the text."""

    def rebuild_text(edits: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def build_segment(edit: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(edits, index - 1).end, F.lit(0))
            return F.concat(slice_text(previous_end, edit.start), edit.replacement)

        tail = slice_text(F.element_at(edits, -1).end, F.length(text))
        return F.concat(F.array_join(F.transform(edits, build_segment), ""), tail)

    def edit_text(edits: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length, not its offset.
        utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
        rebuilt = let(utf32, lambda utf32: rebuild_text(edits, utf32))
        return F.when(F.size(edits) > 0, rebuilt).otherwise(text)

    return let(edits, edit_text)
