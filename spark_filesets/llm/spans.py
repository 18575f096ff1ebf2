"""Find and replace text spans using only built-in expressions. Offsets are zero-based and count code points.

Spark's regex functions return the matched text but not its offset. Offsets are derived from the lengths of the
matches and the gaps between them, within each row and in O(n log n) time for any number of matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_PAGE_SIZE = 1024


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it for each element."""
    return transform(F.array(value), lambda x: func(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative integers, doubling the stride in each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(array))) - 1), array, scan_step
        )

    return evaluate_once(values, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return ``start, end, value, before, after`` for the leftmost non-overlapping matches, which must be non-empty.

    ``before`` is the text since the previous match, and ``after`` is the text up to the next one.
    """

    def build_match_structs(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        segment_lengths = transform(
            values, lambda value, i: length(get(gaps, i)) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, operator.add),
            lambda end, i: struct(
                (end - length(get(values, i))).alias("start"),
                end.alias("end"),
                get(values, i).alias("value"),
                get(gaps, i).alias("before"),
                get(gaps, i + 1).alias("after"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return evaluate_once(
        struct(matches.alias("values"), split(text, pattern).alias("gaps")),
        build_match_structs,
    )


def transform_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Sort spans by start, longest first, and return the array of ``func(span, max_prev_end)``.

    ``max_prev_end`` is the maximum end offset of the preceding spans.
    """

    def apply_to_spans(sorted_spans: Column) -> Column:
        max_prev_ends = prefix_scan(
            concat(F.array(lit(0)), sorted_spans["end"]), greatest
        )
        return zip_with(
            sorted_spans, F.slice(max_prev_ends, 1, size(sorted_spans)), func
        )

    keyed_spans = transform(
        spans,
        lambda span: struct(
            span["start"], (-span["end"]).alias("order"), span.alias("span")
        ),
    )
    return evaluate_once(sort_array(keyed_spans)["span"], apply_to_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``, skipping spans that are fully covered by preceding ones."""

    def apply_replacements(pages: Column) -> Column:
        # Spark finds a substring by scanning from the start of the string, so read only the pages it overlaps.
        def get_substring(start: Column, end: Column) -> Column:
            first_page = (start / _PAGE_SIZE).cast("int")
            last_page = (end / _PAGE_SIZE).cast("int")
            page_text = array_join(
                F.slice(pages, first_page + 1, last_page - first_page + 1), ""
            )
            return substr(page_text, start % _PAGE_SIZE + 1, end - start)

        def build_segment(span: Column, max_prev_end: Column) -> Column:
            prefix = get_substring(max_prev_end, greatest(max_prev_end, span["start"]))
            return when(span["end"] > max_prev_end, concat(prefix, span["replacement"]))

        suffix = substr(text, array_max(spans["end"]) + 1)
        return concat(
            array_join(transform_sorted_spans(spans, build_segment), ""), suffix
        )

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0)
    return when(
        size(spans) > 0, evaluate_once(text_pages, apply_replacements)
    ).otherwise(text)
