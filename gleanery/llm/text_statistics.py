"""Document-level text statistics that distinguish prose from junk in any whitespace-delimited language."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gleanery.llm.arrays import (
    lengths_to_segment_ids,
    split_words,
    string_buffers,
    segment_sums,
    ngram_codes,
)
from gleanery.llm.frames import map_slices

_PUNCTUATION = ".,;:?'\"()-"
# The UTF-8 leading bytes of each character class. Shares are relative to all non-whitespace characters.
_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PUNCTUATION
    ),
    "non_ascii_share": bytes(range(0xC0, 0x100)),
}
SHORT_WORD, LONG_WORD = 3, 20

STATISTICS = (
    "words",
    "word_length",
    "lines",
    "line_length",
    *_CHARACTER_CLASSES,
    "short_word_share",
    "long_word_share",
    "shouted_word_share",
    "letterless_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``STATISTICS`` as finite doubles. All are 0 if the text is null or has no words."""
    return map_slices(
        text,
        measure_texts,
        f"struct<{', '.join(f'{name}: double' for name in STATISTICS)}>",
    )


def measure_texts(texts: pa.Array) -> pa.StructArray:
    """Compute ``STATISTICS`` for a batch, evaluating each distinct word once and weighting it by term frequency."""
    words = split_words(texts)
    vocabulary = words.vocabulary
    word_counts = np.diff(words.offsets)
    pair_keys, term_freqs = np.unique(
        lengths_to_segment_ids(word_counts) * (len(vocabulary) + 1) + words.codes,
        return_counts=True,
    )
    text_ids, word_ids = np.divmod(pair_keys, len(vocabulary) + 1)

    def sum_per_text(per_word: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(
            text_ids, np.asarray(per_word)[word_ids] * term_freqs, len(texts)
        )

    lengths, (data, offsets) = pc.utf8_length(vocabulary).to_numpy(), string_buffers(
        vocabulary
    )
    char_counts = sum_per_text(lengths)
    max_term_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freqs, text_ids, term_freqs)
    trigrams, trigram_counts = ngram_codes(words, 3, per_text=True)
    lines, line_counts = _line_codes(texts)
    stats = {
        "words": word_counts,
        "word_length": _safe_ratio(char_counts, word_counts),
        "lines": line_counts,
        "line_length": _safe_ratio(word_counts, line_counts),
        **{
            name: _safe_ratio(
                sum_per_text(segment_sums(np.isin(data, list(leading_bytes)), offsets)),
                char_counts,
            )
            for name, leading_bytes in _CHARACTER_CLASSES.items()
        },
        "short_word_share": _safe_ratio(
            sum_per_text(lengths <= SHORT_WORD), word_counts
        ),
        "long_word_share": _safe_ratio(sum_per_text(lengths >= LONG_WORD), word_counts),
        "shouted_word_share": _safe_ratio(
            sum_per_text(pc.utf8_is_upper(vocabulary)), word_counts
        ),
        "letterless_word_share": _safe_ratio(
            word_counts - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
            word_counts,
        ),
        "sentence_end_share": _safe_ratio(
            sum_per_text(pc.ends_with(vocabulary, ".")), word_counts
        ),
        "distinct_word_share": _safe_ratio(
            np.bincount(text_ids, minlength=len(texts)), word_counts
        ),
        "top_word_share": _safe_ratio(max_term_freqs, word_counts),
        "repeated_trigram_share": _duplicate_fraction(trigrams, trigram_counts),
        "repeated_line_share": _duplicate_fraction(lines, line_counts),
    }
    return pa.StructArray.from_arrays(
        [stats[name].astype(np.float64) for name in STATISTICS], STATISTICS
    )


def _line_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a code per non-blank line and their count per text. Identical lines within a text share a code."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    encoded = pc.ascii_trim_whitespace(lines.flatten()).dictionary_encode()
    text_ids = pc.list_parent_indices(lines).to_numpy()
    codes = encoded.indices.to_numpy()
    is_non_blank = codes != encoded.dictionary.index("").as_py()
    return (text_ids * len(encoded.dictionary) + codes)[is_non_blank], np.bincount(
        text_ids[is_non_blank], minlength=len(texts)
    )


def _duplicate_fraction(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the fraction of duplicate codes per text. A text's codes must all exceed those of earlier texts."""
    return _safe_ratio(
        segment_sums(
            np.diff(np.sort(codes), prepend=-1) == 0, np.append(0, np.cumsum(counts))
        ),
        counts,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
