"""Licence detection by template matching, using only built-in Spark functions and no shuffle."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import let
from gleanery.llm.frames import with_struct_fields
from gleanery.llm.licence_templates import (
    PROPRIETARY_LICENCE,
    TEMPLATES,
    UNKNOWN_LICENCE,
)

# Matches the year and holder in a copyright line, which vary between copies of a licence.
_COPYRIGHT_HOLDER_PATTERN = r"(?m)^[^\w\n]*+copyright\x20*+(?:\(c\)|©|[0-9]{4}).*?(?=all rights reserved|\.\x20|$)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Generic matches rank below any match that identifies a specific licence.
_LICENCE_TIERS = {UNKNOWN_LICENCE: 1, PROPRIETARY_LICENCE: 2}
# Prevents floating-point rounding from rejecting a coefficient exactly at the threshold.
_TOLERANCE = 1e-9
# Spark map lookups are linear scans, so the bigram-to-code map is split into this many hash buckets.
_HASH_BUCKETS = 1024
_TEMPLATE_SCHEMA = """
    rank: int, tier: int, licence: string, size: int, needed: int, spare: int, longest: long, names: array<int>,
    mask: array<long>"""


def find_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the best matching ``licence``, its ``dice`` coefficient, and all detected ``licences``, sorted by name.

    ``templates`` holds (licence name, template text) pairs. A span of words, regardless of offset or line wrapping,
    matches a template if their word bigrams have a Dice coefficient of at least ``min_dice`` and the span contains
    every bigram of the required phrases in square brackets (the licence name and version). Template bigrams are
    counted once; other bigrams are counted per occurrence. Case, punctuation, copyright holders and the spelling
    of "licence" are ignored.

    Only the best of overlapping matches is kept. Ties are broken by the longer template, then by licence name. A
    statement that names no known licence is reported as ``UNKNOWN_LICENCE``. It ranks below named licences, as does
    "All rights reserved", which also appears in open-source licence headers. If nothing matches, including for null
    or empty text, ``licence`` and ``dice`` are null and ``licences`` is empty.

    Size bounds prune most comparisons. A match must share ``min_dice / (2 - min_dice)`` of a template's bigrams, so
    a bigram prefilter rejects most texts, and most templates are pruned for the rest. Only spans that end with a run
    of template bigrams can be optimal, and their hit and gap counts give an upper bound on the coefficient. Runs
    are not merged beyond the length at which a span could match only through repeated bigrams.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    catalog, code_lookup, prefilter_bigrams = _compile_templates(
        templates, min_dice / (2 - min_dice) * (1 - _TOLERANCE)
    )

    def encode_bigram(bigram: Column, position: Column) -> Column:
        bucket = (F.crc32(bigram.cast("binary")) % _HASH_BUCKETS).cast("int")
        return F.struct(
            position.alias("place"), code_lookup[bucket][bigram].alias("code")
        )

    def match_templates(hits: Column) -> Column:
        def filter_candidate_templates(codes: Column) -> Column:
            eligible = F.filter(
                catalog, lambda template: _has_required_names(template, codes)
            )
            return F.filter(
                eligible,
                lambda t: F.size(
                    F.filter(codes, lambda code: _template_has_bigram(t, code))
                )
                >= t.needed,
            )

        def match_template(template: Column) -> Column:
            template_hits = F.filter(
                hits, lambda hit: _template_has_bigram(template, hit.code)
            )
            return let(
                let(template_hits, _find_hit_runs),
                lambda runs: _best_match_per_run(template, runs, min_dice - _TOLERANCE),
            )

        return F.flatten(
            F.transform(
                let(F.array_distinct(hits.code), filter_candidate_templates),
                match_template,
            )
        )

    def find_matches(bigrams: Column) -> Column:
        hits = F.filter(
            F.transform(bigrams, encode_bigram), lambda hit: hit.code.isNotNull()
        )
        return F.when(
            F.exists(bigrams, lambda bigram: bigram.isin(prefilter_bigrams)),
            let(hits, match_templates),
        )

    def summarize_matches(matches: Column) -> Column:
        best = F.array_min(matches)
        return F.struct(
            best.licence.alias("licence"),
            (-best.negated).alias("dice"),
            F.coalesce(
                F.sort_array(_resolve_overlapping_matches(matches)), F.array()
            ).alias("licences"),
        )

    normalized = F.regexp_replace(
        F.replace(F.lower("text"), F.lit("licenc"), F.lit("licens")),
        _COPYRIGHT_HOLDER_PATTERN,
        "",
    )
    bigrams = let(F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0), _bigrams)
    return with_struct_fields(docs, let(let(bigrams, find_matches), summarize_matches))


def _bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, i: F.concat_ws(" ", words[i], word),
    )


def _template_has_bigram(template: Column, code: Column) -> Column:
    return F.getbit(template.mask[F.shiftright(code, 5)], code.bitwiseAND(31)) == 1


def _has_required_names(template: Column, codes: Column) -> Column:
    return F.forall(template.names, lambda code: F.array_contains(codes, code))


def _find_hit_runs(hits: Column) -> Column:
    """Return the hits' positions (``places``), ``codes``, and the boundary offsets (``cuts``) of consecutive runs."""

    def is_boundary(i: Column) -> Column:
        return ~F.get(hits, i).place.eqNullSafe(F.get(hits, i - 1).place + 1)

    boundaries = F.filter(F.sequence(F.lit(0), F.size(hits)), is_boundary)
    return F.struct(
        hits.place.alias("places"), hits.code.alias("codes"), boundaries.alias("cuts")
    )


def _best_match_per_run(template: Column, runs: Column, min_dice: float) -> Column:
    """Return the best match starting at each run of template bigrams. Better matches sort first."""
    last_run = F.size(runs.cuts) - 2

    def count_gaps(start: Column, hit_count: Column) -> Column:
        """Count non-template bigrams within ``hit_count`` hits from ``start``; null if too few hits remain."""
        return (
            F.get(runs.places, start + hit_count - 1)
            - runs.places[start]
            + 1
            - hit_count
        )

    def find_best_match(run: Column) -> Column:
        start = runs.cuts[run]

        def dice(shared_count: Column, hit_count: Column) -> Column:
            return (
                2
                * shared_count
                / (template.size + shared_count + count_gaps(start, hit_count))
            )

        def may_match(hit_count: Column, extra_runs: Column) -> Column:
            within_max_length = (extra_runs == 0) | (
                hit_count + count_gaps(start, hit_count) <= template.longest
            )
            return within_max_length & (
                dice(F.least(hit_count, template.size), hit_count) >= min_dice
            )

        def score_span(hit_count: Column) -> Column:
            shared_codes = F.array_distinct(F.slice(runs.codes, start + 1, hit_count))
            coefficient = let(
                shared_codes,
                lambda codes: F.when(
                    _has_required_names(template, codes), dice(F.size(codes), hit_count)
                ),
            )
            return F.struct(
                template.tier.alias("tier"),
                (-coefficient).alias("negated"),
                template.rank.alias("rank"),
                template.licence.alias("licence"),
                (hit_count + count_gaps(start, hit_count) + 1).alias("words"),
                runs.places[start].alias("start"),
            )

        end_runs = F.sequence(run, F.least(run + template.spare, last_run))
        hit_counts = F.filter(
            F.transform(end_runs, lambda end_run: runs.cuts[end_run + 1] - start),
            may_match,
        )
        return F.array_min(
            F.filter(
                F.transform(hit_counts, score_span),
                lambda match: -match.negated >= min_dice,
            )
        )

    def has_enough_hits(run: Column) -> Column:
        return count_gaps(runs.cuts[run], template.needed) <= template.spare

    candidate_runs = F.filter(F.sequence(F.lit(0), last_run), has_enough_hits)
    return F.filter(
        F.transform(candidate_runs, find_best_match), lambda match: match.isNotNull()
    )


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Return the licences of matches not overlapped by a better one, so a notice is not also reported as similar ones.

    Two matches conflict if they overlap by at least a third of the shorter one's words. A single pass in text order
    tracks only the best matches still active, which avoids quadratic cost in the number of notices.
    """

    def make_state(names: Column, active_matches: Column) -> Column:
        return F.struct(names.alias("names"), active_matches.alias("leaders"))

    def merge_match(acc: Column, entry: Column) -> Column:
        def remaining_words(active: Column) -> Column:
            return active.start + active.words - entry.start

        def overlaps(active: Column) -> Column:
            return 3 * remaining_words(active) >= F.least(
                active.words, entry.match.words
            )

        ended = F.filter(acc.leaders, lambda active: remaining_words(active) <= 0)
        still_active = F.filter(
            acc.leaders,
            lambda active: (remaining_words(active) > 0) & ~overlaps(active),
        )
        updated = make_state(
            F.array_union(acc.names, ended.licence),
            F.concat(still_active, F.array(entry.match)),
        )
        is_suppressed = F.exists(
            acc.leaders, lambda active: overlaps(active) & (active < entry.match)
        )
        return F.when(is_suppressed, acc).otherwise(updated)

    entries = F.transform(
        matches,
        lambda match: F.struct(match.start.alias("start"), match.alias("match")),
    )
    empty = F.slice(matches, 1, 0)
    return F.aggregate(
        F.sort_array(entries),
        make_state(empty.licence, empty),
        merge_match,
        lambda acc: F.array_union(acc.names, acc.leaders.licence),
    )


def _compile_templates(
    templates: Sequence[tuple[str, str]], min_overlap: float
) -> tuple[Column, Column, list[str]]:
    """Return the template catalog and bigram-to-code lookup as literal columns, plus the prefilter bigrams.

    Every match contains at least one prefilter bigram, at least ``needed`` template bigrams and at most ``spare``
    other bigrams. ``mask`` is a bitset of the template's bigram codes.
    """
    parsed = [
        (name, text, _template_bigrams(text))
        for name, text in templates
        if _template_bigrams(text)
    ]
    frequencies = Counter(
        bigram for *_, bigrams in parsed for bigram in sorted(set(bigrams))
    )
    # Assign low codes to rare bigrams so that the most selective required bigrams are checked first.
    bigram_codes = {
        bigram: code
        for code, bigram in enumerate(sorted(frequencies, key=frequencies.get))
    }
    catalog = []
    prefilter_bigrams = set()
    buckets = [{} for _ in range(_HASH_BUCKETS)]
    for bigram, code in bigram_codes.items():
        buckets[crc32(bigram.encode()) % _HASH_BUCKETS][bigram] = code
    for rank, (name, text, bigrams) in enumerate(
        sorted(parsed, key=lambda entry: (-len(set(entry[2])), entry[0]))
    ):
        distinct, mask = sorted(dict.fromkeys(bigrams), key=len), sum(
            {1 << bigram_codes[bigram] for bigram in bigrams}
        )
        required = sorted(
            {
                b
                for phrase in re.findall(r"\[([^]]*)", text)
                for b in _template_bigrams(phrase)
            },
            key=bigram_codes.get,
        )
        min_shared = math.ceil(len(distinct) * min_overlap)
        prefilter_bigrams.update(required[:1] or distinct[min_shared - 1 :])
        catalog.append(
            {
                "rank": rank,
                "tier": _LICENCE_TIERS.get(name, 0),
                "licence": name,
                "size": len(distinct),
                "needed": min_shared,
                "spare": math.floor(len(distinct) / min_overlap) - len(distinct),
                "longest": math.floor(len(bigrams) / min_overlap),
                "names": [bigram_codes[bigram] for bigram in required],
                "mask": [
                    mask >> shift & 0xFFFFFFFF
                    for shift in range(0, len(bigram_codes), 32)
                ],
            }
        )
    return (
        _array_literal(catalog, f"struct<{_TEMPLATE_SCHEMA}>"),
        _array_literal(buckets, "map<string, int>"),
        sorted(prefilter_bigrams),
    )


def _template_bigrams(text: str) -> list[str]:
    words = re.findall(
        r"[^\W_]+",
        re.sub(_COPYRIGHT_HOLDER_PATTERN, "", text.lower().replace("licenc", "licens")),
    )
    return list(map(" ".join, pairwise(words)))


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
