"""Column expressions for finding and replacing text spans, with offsets measured in code points.

Their cost is near-linear in the length of the text, regardless of the number of spans.
"""

from collections.abc import Callable
from functools import partial
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridops.functions.common import let, make_struct

_UTF32_BOM = "\ufeff".encode("utf-32-be")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative `values` with a prefix scan that doubles its stride each pass."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(start: Column) -> Column:
        max_power = F.log2(F.greatest(F.size(start), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), start, scan_step)

    return let(values, scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return each match's `start`, `end` and `value`, plus the text `before` and `after` it up to the adjacent matches.

    The pattern must not match the empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = running(
            F.transform(values, lambda value, i: F.length(gaps[i]) + F.length(value)),
            add,
        )
        return F.transform(
            ends,
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def _slice_utf32(points: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, which unlike a string can be sliced without scanning from the start."""
    # The decoder strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
    return F.decode(
        F.concat(F.lit(_UTF32_BOM), points.substr(4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )


def spans_to_matches(text: Column, spans: Column) -> Column:
    """Convert sorted `spans` of `text` to the match structs that `regex_matches` returns."""

    def build_matches(points: Column) -> Column:
        def build_match(span: Column, i: Column) -> Column:
            start, end = span["start"], span["end"]
            prev_end = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            next_start = F.coalesce(
                F.get(spans, i + 1)["start"], (F.length(points) / 4).cast("int")
            )
            slices = {
                "value": (start, end),
                "before": (prev_end, start),
                "after": (end, next_start),
            }
            return make_struct(
                start=start,
                end=end,
                **{
                    name: _slice_utf32(points, *bounds)
                    for name, bounds in slices.items()
                }
            )

        return F.transform(spans, build_match)

    return let(F.encode(text, "UTF-32"), build_matches)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace `spans`, sorted by `start`, in `text`. Overlapping spans are merged and use the first one's replacement."""

    def rebuild_text(points: Column, sorted_spans: Column, max_ends: Column) -> Column:
        substring = partial(_slice_utf32, points)

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(substring(prev_end, span["start"]), replacement(span)),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""),
            substring(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_if_any(sorted_spans: Column) -> Column:
        max_ends = running(
            F.transform(sorted_spans, lambda span: span["end"]), F.greatest
        )
        replaced = let(
            F.encode(text, "UTF-32"),
            lambda points: let(
                max_ends, lambda ends: rebuild_text(points, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(spans, replace_if_any)
