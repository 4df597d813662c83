"""Utilities for removing text spans: UTF-8 byte ranges from ``start`` to an exclusive ``end``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from farestage.llm.documents import (
    pack_key_columns,
    evaluate_once,
    disable_broadcast,
    pack_rows,
)

_MAX_UTF8_CHAR_BYTES = 4


def with_spans(docs: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with its ``removed`` spans (empty if none)."""
    joined = pack_rows(docs).join(
        disable_broadcast(pack_key_columns(spans_df)), "key", "left"
    )
    return joined.select("row", coalesce("removed", array()).alias("removed"))


def merge_overlapping(spans: Column, min_overlap: int = 0) -> Column:
    """Merge spans that overlap by at least ``min_overlap`` bytes; 0 also merges adjacent spans.

    Both the start and end offsets must be in ascending order.
    """

    def merge(spans: Column) -> Column:
        def has_break_after(index: Column) -> Column:
            overlap = get(spans, index).end - get(spans, index + 1).start
            return coalesce(overlap < min_overlap, lit(True))

        first_spans = F.filter(spans, lambda _, index: has_break_after(index - 1))
        last_spans = F.filter(spans, lambda _, index: has_break_after(index))
        return zip_with(
            first_spans, last_spans, lambda first, last: span(first.start, last.end)
        )

    return evaluate_once(spans, merge)


def ascending(spans: Column) -> Column:
    """Sort start and end offsets independently, preserving the span count and bytes covered."""
    return zip_with(sort_array(spans.start), sort_array(spans.end), span)


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open range ``[start, end)``."""
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def total_length(spans: Column) -> Column:
    """Return the total length of the spans in bytes. The spans must not overlap."""
    return aggregate(spans, lit(0).cast("long"), lambda acc, x: acc + x.end - x.start)


def bytes_outside(text: Column, spans: Column) -> Column:
    """Concatenate the bytes not covered by the sorted spans. Null text is treated as empty."""
    starts = array_prepend(spans.end, 0)

    def remove_spans(data: Column) -> Column:
        ends = array_append(spans.start, length(data))
        parts = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return evaluate_once(coalesce(text, lit("")).cast("binary"), remove_spans)


def expand_to_char_boundaries(text: Column, spans: Column) -> Column:
    """Expand spans so that they start and end on UTF-8 character boundaries."""

    def expand(data: Column) -> Column:
        def align(offset: Column, step: int) -> Column:
            candidates = (
                offset + step * distance for distance in range(_MAX_UTF8_CHAR_BYTES)
            )
            return coalesce(
                *(when(~is_continuation(pos), pos) for pos in candidates), offset
            )

        def is_continuation(offset: Column) -> Column:
            return data.substr(offset + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))

        return transform(spans, lambda x: span(align(x.start, -1), align(x.end, 1)))

    return evaluate_once(text.cast("binary"), expand)
