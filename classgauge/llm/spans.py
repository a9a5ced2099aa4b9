"""Find, format and replace text spans using only column expressions.

A span is a struct of ``start``, ``rank`` (the tie-breaker between kinds with the same start), ``end``, ``kind``
and ``replacement``. Positions are 0-based code point offsets and ends are exclusive. The text is never rescanned
per span, so long texts with many spans stay cheap.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,replacement:string>>"


@dataclass(frozen=True)
class SpanRule:
    """A rule that emits a ``kind`` span for each leftmost, non-overlapping ``pattern`` match passing ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda match: F.lit(True)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark doesn't eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def span(
    match: Column, end: Column, rank: int, kind: str, replacement: Column
) -> Column:
    """Build the span struct for a match that ends at ``end``."""
    return F.struct(
        (end - F.length(match)).alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def _prefix_scan(
    values: Column, count: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of ``count`` non-negative values, doubling the stride on each pass."""
    strides = F.transform(
        F.sequence(F.lit(0), F.log2(count).cast("int")),
        lambda power: F.pow(2, power).cast("int"),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return F.aggregate(strides, values, scan_step)


def map_regex_matches(
    text: Column, pattern: str, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span`` to each match of ``pattern`` and its end offset, dropping null results."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(
            matches,
            _prefix_scan(segment_lengths, F.size(matches), lambda a, b: a + b),
            to_span,
        )
        return F.when(
            F.size(matches) > 0, F.filter(spans, lambda s: s.isNotNull())
        ).otherwise(empty_spans())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def find_spans(text: Column, rules: Sequence[SpanRule]) -> Column:
    """Return the spans of all rules, sorted by start and then rule order. Spans of different rules may overlap."""

    def apply_rule(rank: int, rule: SpanRule) -> Column:
        def to_span(match: Column, end: Column) -> Column:
            return F.when(
                rule.accepts(match),
                span(match, end, rank, rule.kind, F.lit(f"[{rule.kind.upper()}]")),
            )

        return map_regex_matches(text, rule.pattern, to_span)

    return F.sort_array(
        F.concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )


def to_code_points(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32, so that ``slice_code_points`` can slice it without scanning."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
    sliced = F.substring(code_points, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted ``spans`` in the text. Overlapping spans are merged and use the first one's replacement."""

    def rebuild_text(
        sorted_spans: Column, code_points: Column, max_ends: Column
    ) -> Column:
        def build_segment(current: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(
                slice_code_points(code_points, prev_end, current["start"]),
                current["replacement"],
            )
            return F.when(current["start"] >= prev_end, segment)

        tail = slice_code_points(
            code_points, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), tail
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], F.size(sorted_spans), F.greatest)
        new_text = let(
            to_code_points(text),
            lambda points: let(
                max_ends, lambda ends: rebuild_text(sorted_spans, points, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, new_text).otherwise(text)

    return let(spans, apply_replacements)


def mask_spans(text: Column, spans: Column) -> Column:
    """Mask the sorted, possibly overlapping ``spans`` with spaces, preserving the offsets of all other text."""

    def build_masks(max_ends: Column) -> Column:
        def to_mask(current: Column, i: Column) -> Column:
            start = F.greatest(current["start"], F.get(max_ends, i - 1))
            return current.withField("start", start).withField(
                "replacement", F.repeat(F.lit(" "), current["end"] - start)
            )

        return F.transform(spans, to_mask)

    return replace_spans(
        text, let(_prefix_scan(spans["end"], F.size(spans), F.greatest), build_masks)
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
