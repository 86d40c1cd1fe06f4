"""Match, validate and encode the chord labels of recordings based on their file names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import extract_group, remove, remove_first
from gleanery.operators.ordering import build_dense_codes
from gleanery.operators.relational import join_null_safe
from gleanery.operators.substrings import substring_join

# Replacements that convert a chord symbol to its file name spelling, applied in order.
CHORD_REPLACEMENTS = {"7#5": "aug7", "9#5": "aug9", "#": "s", "\\": "_"}
# A clip's file name contains its tuning and recording details; the chord precedes the playing style.
CLIP_NAME_PATTERN = r"t_([A-Za-z0-9]+)_([^\n]+)\.mp3"
CHORD_TOKEN_PATTERN = r"guitar([^\n]+?)(fast|slow|strum)"


def root_tone(chord: str) -> Column:
    """Extract a chord's root letter (A to G), without its accidental."""
    return extract_group(chord, "^[A-G]", 0)


def labelled_clips(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each guitar chord clip to the chords listed in the catalog for its recording.

    An unmatched clip keeps one row with a null chord. If a clip has multiple ``candidates``, only the chords
    that appear in its file name are kept.
    """
    parsed_clips = (
        clips.filter("folder = 'chords' AND contains(file_name, 'guitar')")
        .select("clip_id", "file_name")
        .withColumns(
            {
                "tuning": extract_group("file_name", CLIP_NAME_PATTERN, 1),
                "details": extract_group("file_name", CLIP_NAME_PATTERN, 2),
            }
        )
        .withColumn(
            "details", remove(remove_first("details", "tuning"), "music|guitar")
        )
    )
    entries = catalog.filter("contains(audio_id, 'guitar')").dropna(
        subset=["chord", "clean", "guitar_string"]
    )
    chord_counts = _count_chords_by_key(
        entries.withColumn("details", remove_first("clean", "guitar_string")), "details"
    )
    return (
        join_null_safe(parsed_clips, chord_counts, ["details"], "left")
        .selectExpr(
            *parsed_clips.columns, "chord", "int(coalesce(candidates, 0)) AS candidates"
        )
        .filter("candidates <= 1 OR contains(file_name, chord)")
    )


def get_unambiguous_labels(clips: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``(clip_id, chord)`` for clips that ``labelled_clips`` matches to exactly one chord."""
    unique_chord = F.expr("if(count(*) = 1, max(chord), NULL) AS chord")
    return (
        labelled_clips(clips, catalog)
        .groupBy("clip_id")
        .agg(unique_chord)
        .filter("chord IS NOT NULL")
    )


def filter_consistent_entries(catalog: DataFrame) -> DataFrame:
    """Return the entries whose recording key contains the file name ``spelling`` of their chord."""
    spelling = F.col("chord")
    for symbol, replacement in CHORD_REPLACEMENTS.items():
        spelling = F.replace(spelling, F.lit(symbol), F.lit(replacement))
    entries = catalog.select(
        "entry_id", "chord", spelling.alias("spelling"), "audio_id", "clean"
    )
    return entries.filter("contains(clean, spelling)")


def recovered_labels(clips: DataFrame, entries: DataFrame) -> DataFrame:
    """Look up chords for unlabelled clips by joining to ``entries`` on the chord token in the file name."""
    clip_tokens = clips.select(
        "clip_id", extract_group("file_name", CHORD_TOKEN_PATTERN).alias("token")
    )
    entry_tokens = entries.withColumn(
        "token", extract_group("audio_id", CHORD_TOKEN_PATTERN)
    ).filter("token IS NOT NULL")
    return join_null_safe(
        clip_tokens, _count_chords_by_key(entry_tokens, "token"), ["token"], "left"
    ).selectExpr(
        "clip_id",
        "token",
        "chord",
        "coalesce(entries, 0) AS entries",
        "candidates > 1 IS TRUE AS is_ambiguous",
    )


def find_duplicate_entries(catalog: DataFrame) -> DataFrame:
    """Return all entries with a duplicate ``audio_id``, setting ``is_conflict`` where their chords differ."""
    duplicates = (
        catalog.groupBy("audio_id")
        .agg(
            F.expr("count(*) AS listings"),
            F.expr("min(chord) < max(chord) IS TRUE AS is_conflict"),
        )
        .filter("listings > 1")
    )
    return join_null_safe(
        catalog.select("entry_id", "audio_id", "chord"), duplicates, ["audio_id"]
    )


def build_chord_dictionary(catalog: DataFrame) -> DataFrame:
    """Return one row per chord with its dense index, root tone and dense tone index (-1 if it has no tone)."""
    chords = build_dense_codes(catalog, "chord", "chord_idx").withColumn(
        "tone", root_tone("chord")
    )
    # There are at most seven tones, so the sorted array fits in a scalar subquery.
    tones = chords.selectExpr("sort_array(collect_set(tone))").scalar()
    return chords.withColumn("tones", tones).selectExpr(
        "chord",
        "int(chord_idx) AS chord_idx",
        "tone",
        "int(coalesce(array_position(tones, tone), 0) - 1) AS tone_idx",
    )


def encode_entries(catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each entry with its chord and tone indexes, using -1 for missing values."""
    encoded = join_null_safe(
        catalog.select("entry_id", "chord"), dictionary, ["chord"], "left"
    )
    return encoded.fillna(-1, ["chord_idx", "tone_idx"])


def _count_chords_by_key(entries: DataFrame, key: str) -> DataFrame:
    """Count the ``entries`` per key and chord, and the distinct chords (``candidates``) per key."""
    counts = entries.groupBy(key, "chord").agg(F.expr("count(*) AS entries"))
    return join_null_safe(
        counts, counts.groupBy(key).agg(F.expr("count(entries) AS candidates")), [key]
    )


def tag_files(files: DataFrame, rules: DataFrame) -> DataFrame:
    """Match ``(pattern, tag)`` rules to file names, returning the match count and longest pattern per file and tag.

    Ties on length are broken lexicographically. A file that matches no rule keeps one row with a null tag.
    """
    rules = rules.dropna().distinct()
    files = files.select("clip_id", "file_name")
    longest_pattern = "min(struct(-length(pattern), pattern)).pattern AS pattern"
    matches = substring_join(files, ["clip_id"], "file_name", rules, "pattern").join(
        rules, "pattern"
    )
    tags = matches.groupBy("clip_id", "tag").agg(
        F.expr("count(*) AS rules"), F.expr(longest_pattern)
    )
    return files.join(tags, "clip_id", "left").fillna(0, "rules")
