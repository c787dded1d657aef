"""Column expressions for the words, lines and bytes of a text. All run in subquadratic time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regular expressions, whitespace means the space character and control characters 9 to 13.
WORD_PATTERN = r"\S+"

# Index ranges in ascending order. Indices are zero-based and ``end`` is exclusive.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def lines(text: Column | str) -> Column:
    """Split ``text`` on line feeds. Null or empty text yields one empty line."""
    return F.split(null_to_empty(text), "\n")


def total(counts: Column | str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def span(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def total_length(spans: Column | str) -> Column:
    return total(F.transform(spans, lambda s: s["end"] - s["start"]))


def merged(spans: Column, like: Column | None = None) -> Column:
    """Merge overlapping or adjacent spans in an unsorted array.

    If given, ``like`` holds the same spans in another unit and is used to test for overlap or adjacency.
    """
    like = spans if like is None else like
    endpoints = F.array(
        *[
            F.sort_array(source[field])
            for source in (spans, like)
            for field in ("start", "end")
        ]
    )

    def merge_sorted(sorted_endpoints: Column) -> Column:
        starts, ends, like_starts, like_ends = (sorted_endpoints[i] for i in range(4))

        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(like_starts, i) > F.get(like_ends, i - 1), F.lit(True)
            )

        merged_starts = F.filter(starts, lambda _, i: has_gap_before(i))
        return F.zip_with(
            merged_starts, F.filter(ends, lambda _, i: has_gap_before(i + 1)), span
        )

    return let(endpoints, merge_sorted)


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps not covered by ``spans`` in a sequence of ``length`` elements."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(length.cast("int")))
    return F.filter(
        F.zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"]
    )


def spans_excluding(positions: Column, length: Column) -> Column:
    """Return spans covering all ``length`` elements except ``positions``, which must be in ascending order."""
    return complement_spans(
        F.transform(positions, lambda position: span(position, position + 1)), length
    )


def select_lines(text: Column, line_spans: Column) -> Column:
    """Return the lines of ``text`` within ``line_spans``, joined by line feeds."""
    positions = F.flatten(
        F.transform(line_spans, lambda s: F.sequence(s["start"], s["end"] - 1))
    )
    return let(
        lines(text),
        lambda all_lines: F.array_join(
            F.transform(positions, lambda i: F.get(all_lines, i)), "\n"
        ),
    )


def slice_bytes(data: Column, byte_span: Column) -> Column:
    """Return the bytes of ``data`` within ``byte_span``."""
    return F.substring(
        data, byte_span["start"] + 1, byte_span["end"] - byte_span["start"]
    )


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Remove the UTF-8 bytes in ``spans`` from ``text``. Cast the result to binary if a span may split a character."""

    def concat_remaining(data: Column) -> Column:
        parts = F.transform(
            complement_spans(spans, F.length(data)),
            lambda gap: slice_bytes(data, gap).cast("string"),
        )
        return F.array_join(parts, "")

    return F.when(
        F.size(spans) > 0, let(text.cast("binary"), concat_remaining)
    ).otherwise(text)
