"""Detect and redact secrets using three regex rules and a Markov model that flags random-looking tokens.

All logic is expressed with built-in column functions, so a scan requires no shuffle. Span offsets are
zero-based code point positions, with exclusive ends.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.columns import eval_once, or_empty, prefix_scan
from hourcast.llm.randomness import RandomnessModel

# Regex for each kind of span. Spans with the same start offset are sorted in this order.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}",
}
RULE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 6
MIN_DISTINCT_CHARACTERS = 6
MIN_LOG_RATIO = 8.0
MIN_LOG_RATIO_PER_CHARACTER = 0.3
PLACEHOLDER = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
    min_per_character: float = MIN_LOG_RATIO_PER_CHARACTER,
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each span, sorted by start.

    A token of 16 or more characters is flagged as ``random`` if its score meets both thresholds, unless it
    has too few distinct characters, as separator lines and masked values do. Spans of the same kind never
    overlap; spans of different kinds may. Null and empty texts have no spans. Each row is scanned in full
    and independently. An existing ``secrets`` column is overwritten.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def looks_random(match: Column) -> Column:
        token = F.replace(match, F.lit("="))
        meets_threshold = model.score(token) >= F.greatest(
            F.lit(min_log_ratio), min_per_character * F.length(token)
        )
        return meets_threshold & (
            F.size(F.array_distinct(F.split(token, ""))) >= MIN_DISTINCT_CHARACTERS
        )

    predicates = {"assign": has_long_value, "random": looks_random}
    spans_per_kind = [
        _find_match_spans(
            or_empty(text), pattern, rank, predicates.get(kind, lambda _: F.lit(True))
        )
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    kinds = F.lit(list(PATTERNS))
    secrets = F.transform(
        F.sort_array(F.concat(*spans_per_kind)),
        lambda span: F.struct(
            kinds[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return docs.withColumn("secrets", secrets)


def _find_match_spans(
    text: Column, pattern: str, rank: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of the leftmost, non-overlapping matches that satisfy ``predicate``.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.length),
            operator.add,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(
                match.counts,
                F.struct(
                    (end - match.length).alias("start"),
                    F.lit(rank).alias("rank"),
                    end.alias("end"),
                ),
            ),
        )
        return F.when(
            F.exists(matches, lambda match: match.counts), F.array_compact(spans)
        ).otherwise(F.array())

    flagged_matches = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda match: F.struct(
            F.length(match).alias("length"), predicate(match).alias("counts")
        ),
    )
    return eval_once(flagged_matches, compute_spans)


def describe(secrets: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact(
    text: Column | str, secrets: Column, placeholder: str = PLACEHOLDER
) -> Column:
    """Replace each run of overlapping spans with one placeholder. Text with no spans, including null, is unchanged."""

    def join_segments(spans: Column, utf32_text: Column, max_ends: Column) -> Column:
        def get_preceding_segment(span: Column, i: Column) -> Column:
            start = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span.start >= start, _slice_utf32(utf32_text, start, span.start)
            )

        suffix = _slice_utf32(utf32_text, F.element_at(max_ends, -1), F.length(text))
        return F.array_join(
            F.array_append(F.transform(spans, get_preceding_segment), suffix),
            placeholder,
        )

    def replace_spans(spans: Column) -> Column:
        max_ends = prefix_scan(F.transform(spans, lambda span: span.end), F.greatest)
        inputs = F.struct(
            F.encode(text, "UTF-32").alias("wide"), max_ends.alias("reach")
        )
        return F.when(
            F.size(spans) > 0,
            eval_once(inputs, lambda args: join_segments(spans, args.wide, args.reach)),
        )

    return F.coalesce(eval_once(secrets, replace_spans), text)


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Slice UTF-32 text, which unlike UTF-8 is fixed-width and does not need to be scanned from the start.

    A byte order mark is prepended so that the decoder does not strip one that is part of the text.
    """
    bom = F.lit(codecs.BOM_UTF32_BE)
    return F.decode(
        F.concat(bom, F.substring(utf32_text, 4 * start + 1, 4 * (end - start))),
        "UTF-32",
    )
