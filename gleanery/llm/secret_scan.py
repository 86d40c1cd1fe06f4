"""Detect and redact credentials using only Spark built-in functions, without a shuffle."""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import let


class CharacterClass(NamedTuple):
    """Entropy detection settings for an ASCII ``alphabet``.

    A run of these characters is a secret if any substring of length ``window`` has at least ``min_bits`` of
    entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Patterns reported regardless of entropy. An assignment's value (group 2) needs at least MIN_VALUE_LENGTH characters.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_VALUE_LENGTH = 6

# Over 90% of random windows in each class reach its entropy threshold, while words and names stay well below it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives: words and paths, constants, numbers, UUIDs, and documentation placeholders.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,}+|[/_+-])++",
    r"[A-Z/_+-]++",
    r"[0-9/_+-]++",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"(?i).*(?:example|placeholder|abcdefgh|0123456789).*",
)

# Long texts and runs are processed in blocks of this many characters.
_BLOCK_SIZE = 256


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end)`` of each finding.

    Offsets are zero-based code points, and ``end`` is exclusive. The leftmost non-overlapping matches of each
    pattern in ``SECRET_PATTERNS`` are always reported. High-entropy runs of each character class are reported
    unless an ``allow_list`` pattern matches the whole run or an earlier finding covers it. Findings are sorted by
    start, then by kind in declaration order. Null or empty text gives an empty array.
    """
    return docs.withColumn(
        "secrets", _detect_secrets(F.col("text"), classes, allow_list)
    )


def expand_cuts_over_secrets(text: Column, cuts: Column) -> Column:
    """Return sorted ``(start, end)`` UTF-8 byte ranges that can be removed from ``text`` without splitting a secret.

    A partial secret, such as a value without its keyword, would be missed by a later scan. A cut that overlaps or
    is adjacent to a secret is therefore expanded to cover it, and a cut entirely within a secret is dropped.
    """

    def expand_cuts(secrets: Column) -> Column:
        return F.array_except(_merged(F.concat(secrets, cuts)), _merged(secrets))

    # Secrets are ASCII, so decoding one character per byte finds the same secrets, with byte offsets.
    findings = _detect_secrets(
        F.decode(text.cast("binary"), "ISO-8859-1"), CHARACTER_CLASSES, ALLOW_LIST
    )
    secret_spans = F.transform(findings, lambda span: _make_span(span.start, span.end))
    return F.when(F.size(cuts) > 0, let(secret_spans, expand_cuts)).otherwise(cuts)


def _detect_secrets(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    text, kinds = F.coalesce(text, F.lit("")), [
        *SECRET_PATTERNS,
        *(char_class.kind for char_class in classes),
    ]
    matches = {
        kind: _find_matches(text, pattern) for kind, pattern in SECRET_PATTERNS.items()
    }
    matches["assign"] = F.filter(
        matches["assign"],
        lambda match: F.length(
            F.regexp_extract(match.value, SECRET_PATTERNS["assign"], 2)
        )
        >= MIN_VALUE_LENGTH,
    )
    matches |= {
        char_class.kind: _find_high_entropy_runs(text, char_class, allow_list)
        for char_class in classes
    }

    def to_ranked_spans(kind: str) -> Column:
        rank = F.lit(kinds.index(kind)).alias("rank")
        return F.transform(
            matches[kind],
            lambda m: F.struct(m.start.alias("start"), rank, m.end.alias("end")),
        )

    def drop_covered_runs(spans: Column) -> Column:
        return let(
            _running_max_end(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span.rank < len(SECRET_PATTERNS))
                | (span.end > max_ends[i]),
            ),
        )

    def to_finding(span: Column) -> Column:
        return F.struct(
            F.lit(kinds)[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return F.transform(
        let(F.sort_array(F.concat(*map(to_ranked_spans, kinds))), drop_covered_runs),
        to_finding,
    )


def redact_spans(text: Column, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each group of overlapping ``spans`` in ``text`` with one ``marker``. Spans must be sorted by start."""

    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # ``substring`` counts code points from the start of the text, which is quadratic over many spans.
            first_block = F.floor(start / _BLOCK_SIZE).cast("int")
            last_block = F.floor(end / _BLOCK_SIZE).cast("int")
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return block_text.substr(start % _BLOCK_SIZE + 1, end - start)

        def redact_segment(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), F.lit(marker)),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}"), 0)
    redacted = let(
        text_blocks,
        lambda blocks: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(blocks, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def peak_entropy(value: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding window of ``window`` characters.

    ``value`` must be a run of ``alphabet`` characters. A window's entropy is ``log2(window) - mass / window``,
    where ``mass`` is the sum of ``n * log2(n)`` over its character counts. Each step changes two counts, so only
    two terms of ``mass`` are updated. Terms are fixed-point integers, so rounding error does not accumulate over
    long runs. Returns null if the run is shorter than the window.
    """
    scale = 1 << 40
    terms = F.lit([round(scale * n * math.log2(max(n, 1))) for n in range(window + 1)])

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state.counts[symbol]
        return F.struct(
            F.transform(
                state.counts, lambda n, i: F.when(i == symbol, n + delta).otherwise(n)
            ).alias("counts"),
            (state.mass + terms[count + delta] - terms[count]).alias("mass"),
            state.least.alias("least"),
        )

    def compute_min_mass(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            def evict_oldest(current: Column) -> Column:
                with_min = current.withField(
                    "least", F.least(current.least, current.mass)
                )
                return F.when(
                    i >= window - 1, update_count(with_min, symbols[i - window + 1], -1)
                ).otherwise(current)

            return let(update_count(state, symbols[i], 1), evict_oldest)

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"),
            F.lit(0).cast("bigint").alias("mass"),
            F.lit(None).cast("bigint").alias("least"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1),
            initial_state,
            slide_window,
            lambda state: state.least,
        )

    encoded = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(alphabet), character) - 1
    )
    return F.round(
        math.log2(window) - let(encoded, compute_min_mass) / (scale * window), 9
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def has_high_entropy(run: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.length(run) - char_class.window + 1, F.lit(_BLOCK_SIZE)
        )
        blocks = F.transform(
            starts,
            lambda start: run.substr(
                start, F.lit(_BLOCK_SIZE + char_class.window - 1)
            ).cast("string"),
        )
        return F.exists(
            F.array_distinct(blocks),
            lambda block: peak_entropy(block, char_class.alphabet, char_class.window)
            >= char_class.min_bits,
        )

    allow_pattern = "|".join(f"^(?:{pattern})$" for pattern in allow_list) or "(?!)"
    runs = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    candidates = F.filter(runs, lambda run: ~run.value.rlike(allow_pattern))
    return F.filter(
        candidates, lambda run: let(run.value.cast("binary"), has_high_entropy)
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``(start, end, value)`` of each regex match. Offsets are prefix sums of match and gap lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(
            F.split(F.when(F.size(values) > 0, text).otherwise(""), pattern),
            1,
            F.size(values),
        )
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values,
            _prefix_scan(lengths, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            sorted_spans.start, lambda start, i: (i == 0) | (start > max_ends[i])
        )
        ends = F.filter(
            max_ends,
            lambda end, i: (i > 0)
            & F.coalesce(F.get(sorted_spans, i).start > end, F.lit(True)),
        )
        return F.zip_with(starts, ends, _make_span)

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum ``end`` before each span (0 for the first), followed by the overall maximum."""
    return _prefix_scan(
        F.array_prepend(F.transform(spans, lambda span: span.end), 0), F.greatest
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers.

    Uses doubling strides (a Hillis-Steele scan), because appending one element at a time is quadratic.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda items: F.aggregate(
            F.filter(strides, lambda n: n < F.size(items)), items, scan_step
        ),
    )
