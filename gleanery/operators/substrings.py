"""Multi-pattern literal substring matching for short texts such as names, paths and titles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.session import materialize

# Each pattern is indexed by its prefix n-gram, using the largest of these sizes that fits the pattern.
NGRAM_SIZES = (8, 4, 2, 1)


def substring_join(
    texts: DataFrame, keys: Sequence[str], text: str, patterns: DataFrame, pattern: str
) -> DataFrame:
    """Return one ``(keys, pattern)`` row per distinct pattern found in ``text``. ``keys`` must be unique in ``texts``.

    Matching is literal and by code point. Null and empty patterns and null texts match nothing.

    An index maps each prefix n-gram to the lengths of the patterns that start with it. Wherever a text contains such
    an n-gram, a candidate substring of each length is extracted and equi-joined to the patterns. A text is thus never
    paired with a pattern it does not contain, however many patterns share a prefix, and neither table has to be small.
    """
    ngram_size_sql = f"CASE {' '.join(f'WHEN _length >= {size} THEN {size}' for size in NGRAM_SIZES)} END"
    indexed_patterns = materialize(
        patterns.select(pattern)
        .filter(f"{pattern} != ''")
        .distinct()
        .selectExpr("*", f"length({pattern}) AS _length")
        .selectExpr("*", f"left({pattern}, {ngram_size_sql}) AS _gram")
    )
    ngram_sizes = [
        size
        for (size,) in indexed_patterns.select(F.length("_gram")).distinct().collect()
    ]
    ngrams = (
        texts.select(
            *keys, text, F.explode(F.lit(ngram_sizes).cast("array<int>")).alias("_size")
        )
        .filter(f"length({text}) >= _size")
        .selectExpr("*", f"explode(sequence(1, length({text}) - _size + 1)) AS _start")
        .selectExpr(*keys, "_start", f"substring({text}, _start, _size) AS _gram")
    )
    # Join the text back only after the index lookup, to avoid shuffling it once per character.
    candidates = (
        ngrams.join(indexed_patterns.select("_gram", "_length").distinct(), "_gram")
        .join(texts.select(*keys, text), list(keys))
        .filter(f"_start + _length <= length({text}) + 1")
        .selectExpr(*keys, f"substring({text}, _start, _length) AS {pattern}")
    )
    return (
        candidates.join(indexed_patterns, pattern, "left_semi")
        .select(*keys, pattern)
        .distinct()
    )
