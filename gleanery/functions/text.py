"""Unicode-aware text cleaning. Spark's built-in ``trim`` and ``\\s`` only handle ASCII whitespace."""

from __future__ import annotations

from string import Formatter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
SPACE_PATTERN = r"\p{IsWhite_Space}"
WORD_PATTERN = r"\P{IsWhite_Space}+"


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def remove(text: ColumnOrName, pattern: str) -> Column:
    """Remove every match of ``pattern`` in a single left-to-right pass."""
    return F.regexp_replace(text, pattern, "")


def to_single_line(text: ColumnOrName) -> Column:
    """Remove the newlines and tabs left over from page formatting."""
    return F.translate(text, "\n\t", "")


def word_count(text: ColumnOrName) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN))


def first_word(text: ColumnOrName) -> Column:
    return extract_group(text, WORD_PATTERN, 0)


def extract_group(text: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null instead of an empty string if nothing is captured."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))


def split_to_columns(
    text: ColumnOrName, separator: str, names: list[str]
) -> dict[str, Column]:
    """Split on the first matches of ``separator`` into one column per name. Missing parts are null."""
    parts = F.split(text, separator, len(names))
    return {name: F.get(parts, index) for index, name in enumerate(names)}


def remove_first(text: ColumnOrName, needle: ColumnOrName) -> Column:
    """Remove the first literal occurrence of ``needle`` from ``text``; null if either is null."""
    start = F.position(needle, text)
    return F.when(start == 0, as_column(text)).otherwise(
        F.overlay(text, F.lit(""), start, F.length(needle))
    )


def fold_accents(text: ColumnOrName) -> Column:
    """Apply NFD normalization and drop combining marks. Uses Arrow because Spark has no built-in normalizer."""

    @F.arrow_udf("string")
    def strip_combining_marks(values: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(values, "NFD"), r"\p{M}", ""
        )

    return strip_combining_marks(text)


def base_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def without_extension(name: ColumnOrName) -> Column:
    return remove(name, r"\.[^.]*\z")


def slugify(text: ColumnOrName, max_tokens: int) -> Column:
    """A short lower-case name for file paths: ``Rain - Roof, heavy 2`` gives ``rain_roof_heavy``."""
    return F.substring_index(
        F.lower(F.translate(remove(text, "- "), " ,", "_")), "_", max_tokens
    )


def fill_template(template: str) -> Column:
    """Render a template, replacing each ``{name}`` with that column's value. Escape literal braces by doubling them."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.col(name).cast("string"))
    return F.concat(*parts)
