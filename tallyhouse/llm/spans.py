"""Column expressions over spans: arrays of structs with `start` and exclusive `end`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import bind_once

SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct from `start` and exclusive `end`."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array. Null input gives an empty array.

    Starts and ends are sorted separately; a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = [
        F.sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    ]
    return F.coalesce(
        bind_once(F.struct(*bounds), merge_sorted), F.array().cast(SPANS_SCHEMA)
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after merged spans. The first and last may be empty."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    return F.zip_with(starts, F.array_append(spans["start"], length.cast("long")), span)
