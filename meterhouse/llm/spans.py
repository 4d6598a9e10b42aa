"""Column expressions for arrays of half-open spans, ``struct<start, end>``, within one text."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from meterhouse.llm.frames import let

SPANS_TYPE = "array<struct<start: long, end: long>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct for ``[start, end)``."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty one."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def estimate_row_bytes(spans: Column) -> Column:
    """Estimate the in-memory size, in bytes, of a row containing an ID and these spans."""
    return 64 + 32 * size(spans)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order."""

    # With starts and ends sorted independently, there is a gap wherever the i-th end precedes the
    # next start.
    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return let(
        starts, lambda starts: let(ends, lambda ends: merge_sorted(starts, ends))
    )


def total_length(spans: Column) -> Column:
    """Sum the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Widen byte spans of the UTF-8 ``data`` so that none starts or ends inside a character."""

    def find_boundary(data: Column, position: Column, step: int) -> Column:
        candidates = array(*(position + step * distance for distance in range(4)))
        byte_at = partial(substring, data, len=1)
        return F.filter(
            candidates,
            lambda offset: ~byte_at((offset + 1).cast("int")).between(b"\x80", b"\xbf"),
        )[0]

    def widen_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda x: span(
                find_boundary(data, x["start"], -1), find_boundary(data, x["end"], 1)
            ),
        )

    return let(let(data, widen_spans), merged)


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the slices of the binary ``data`` before, between and after merged byte spans."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], octet_length(data).cast("long"))
    return let(
        data,
        lambda data: zip_with(
            starts,
            ends,
            lambda start, end: substring(
                data, (start + 1).cast("int"), (end - start).cast("int")
            ),
        ),
    )


def concat_pieces(pieces: Column) -> Column:
    """Concatenate binary slices into one string, preserving their bytes."""
    return array_join(pieces.cast("array<string>"), "")
