"""Helpers for spans of words, lines or bytes, stored as structs with a zero-based ``start`` and a ``length``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import with_shuffle_hash_hint
from tillhouse.llm.expressions import index_range, let

_SPANS_TYPE = "array<struct<start: bigint, length: bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    With starts and ends sorted independently, a new span begins exactly where a start exceeds the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: F.struct(start, end - start)
        )

    starts = F.sort_array(F.transform(spans, lambda span: span.start))
    ends = F.sort_array(F.transform(spans, lambda span: span.start + span.length))
    return let(
        F.array(starts, ends), lambda bounds: merge_sorted(bounds[0], bounds[1])
    ).cast(_SPANS_TYPE)


def total_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda total, span: total + span.length
    )


def span_gaps(spans: Column, size: Column) -> Column:
    """Return the complement of sorted, disjoint spans within ``[0, size)``. The first and last gap may be empty."""

    def gap_before(index: Column) -> Column:
        previous = F.get(spans, index - 1)
        start = F.coalesce(previous.start + previous.length, F.lit(0))
        return F.struct(start, F.coalesce(F.get(spans, index).start, size) - start)

    return F.transform(index_range(F.size(spans) + 1), gap_before).cast(
        "array<struct<start: int, length: int>>"
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Return the array elements not covered by the sorted, disjoint ``spans``."""

    def slice_gaps(items: Column) -> Column:
        gaps = span_gaps(spans, F.size(items))
        return F.transform(
            gaps,
            lambda gap: F.transform(
                index_range(gap.length), lambda i: items[gap.start + i]
            ),
        )

    return F.flatten(let(items, slice_gaps))


def collect_removed_spans(spans: DataFrame) -> DataFrame:
    """Aggregate ``(doc_id, start, length)`` rows into one ``removed`` array of merged spans per ``doc_id``."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    return spans_by_doc.select("doc_id", merge_spans(F.col("spans")).alias("removed"))


def with_removed_spans(documents: DataFrame, removed_spans: DataFrame) -> DataFrame:
    """Left join the ``removed`` spans onto each document, defaulting to an empty array."""
    left = documents.drop("removed").alias("document")
    right = with_shuffle_hash_hint(removed_spans.alias("cut"))
    joined = left.join(right, F.col("document.doc_id") == F.col("cut.doc_id"), "left")
    return joined.select(
        "document.*",
        F.coalesce("cut.removed", F.array().cast(_SPANS_TYPE)).alias("removed"),
    )
