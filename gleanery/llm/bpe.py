"""Byte pair encoding (BPE) using a bounded-lookahead transducer, with incremental decoding."""

from __future__ import annotations

import codecs
import json
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gleanery.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    string_buffers,
    segment_sums,
)
from gleanery.llm.frames import map_slices, with_struct_fields
from gleanery.llm.transducer import Transducer

# Bytes of text per encoding batch. A word repeated within a batch goes through BPE merging only once.
ENCODE_BATCH_BYTES = 4 << 20
# Number of token ids decoded per step.
DECODE_STEP_SIZE = 1 << 16

# Vocabulary files map printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text yields an empty array.

    The ids match the tokenizers library with ``add_special_tokens=False``; special tokens that appear
    literally in the text are recognized. The tokenizer file is read on the driver. It must describe a
    byte-level BPE whose words never extend from non-whitespace into whitespace. No shuffle is required.
    """
    return docs.withColumn(
        "ids",
        map_slices(
            F.col("text"), Encoder(tokenizer_path), "array<int>", ENCODE_BATCH_BYTES
        ),
    )


def decode_ids(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text of ``ids``, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
    """
    return docs.withColumn(
        "decoded",
        map_slices(F.col("ids"), Decoder(tokenizer_path).decode_lists, "string"),
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply ``encode_texts`` and ``decode_ids`` in one Python worker, to avoid sending the ids to a second one."""
    encoder = Encoder(tokenizer_path)
    decoder = Decoder(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [ids := encoder(texts), decoder.decode_lists(ids)], ["ids", "decoded"]
        )

    return with_struct_fields(
        docs,
        map_slices(
            F.col("text"),
            round_trip,
            "ids array<int>, decoded string",
            ENCODE_BATCH_BYTES,
        ),
    )


def encode_to_binary(text: Column, tokenizer_path: str) -> Column:
    """Return the ids of ``encode_texts`` as little-endian 32-bit values in one binary, for cheap slicing and storage."""
    return map_slices(
        text, Encoder(tokenizer_path).as_binary, "binary", ENCODE_BATCH_BYTES
    )


class Encoder:
    """Pre-tokenizes a batch of texts into words, maps them to byte-level symbols, and runs the transducer.

    Texts are split into *chunks* at whitespace and punctuation, and each distinct chunk is encoded once. Words are
    defined by the tokenizer's own normalizer and pre-tokenizer, since their Unicode tables determine the ids. Both
    are slow, so for letter-only chunks they are called once per distinct letter rather than once per chunk.
    """

    def __init__(self, tokenizer_path: str):
        spec = _read_tokenizer_spec(tokenizer_path)
        tokenizer = Tokenizer.from_file(tokenizer_path)
        vocabulary = spec["model"]["vocab"]
        word_suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in spec["model"]["merges"]
        ]
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.transducer = Transducer(vocabulary | self._special, merges, word_suffix)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._symbols = {symbol: vocabulary[symbol] for symbol in _CHAR_TO_BYTE}
        self._at_word_end = np.arange(
            max((vocabulary | self._special).values()) + 1, dtype=np.int32
        )
        self._at_word_end[list(self._symbols.values())] = [
            vocabulary[symbol + word_suffix] for symbol in _CHAR_TO_BYTE
        ]
        punctuation = set(string.punctuation).difference("'", *self._special)
        self._ends_letters = np.isin(
            range(256),
            [ord(char) for char in punctuation if len(self._words(f"a{char}")) == 2],
        )
        self._spellings: dict[int, bytes | None] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = string_buffers(self.as_binary(texts))
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    def as_binary(self, texts: pa.Array) -> pa.Array:
        data, offsets = string_buffers(texts)
        chunk_offsets = self._chunk_offsets(data, offsets)
        chunks = (
            binary_array(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        is_alpha, alpha_ids = self._encode_letters(chunks.dictionary)
        ids = pa.concat_arrays(
            [alpha_ids, self._encode_any(chunks.dictionary.filter(~is_alpha))]
        )
        positions = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        data, id_offsets = string_buffers(
            ids.take(positions[chunks.indices.to_numpy()])
        )
        return binary_array(
            data, id_offsets[np.searchsorted(chunk_offsets, offsets)]
        ).cast(pa.binary())

    def _encode_letters(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of letter-only chunks (one leading whitespace character is allowed) and their token ids."""
        code_points = np.frombuffer(
            str(string_buffers(chunks)[0], "utf-8").encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets(pc.utf8_length(chunks).to_numpy())
        is_present = np.bincount(code_points) > 0
        char_symbols = pa.array(
            map(self._spelling, np.flatnonzero(is_present).tolist()), pa.large_binary()
        )
        char_indices = (np.cumsum(is_present) - 1)[code_points]
        is_space = code_points <= 0x20
        is_space[offsets[:-1][np.diff(offsets) > 1]] = False
        is_alpha = (
            segment_sums(
                is_space | np.asarray(char_symbols.is_null())[char_indices], offsets
            )
            == 0
        )
        data, starts = string_buffers(char_symbols.fill_null(b"").take(char_indices))
        data, starts = string_buffers(
            binary_array(data, starts[offsets]).filter(is_alpha)
        )
        return is_alpha, binary_array(
            *self._transduce(data.view(np.int32).copy(), starts // 4)
        )

    def _encode_any(self, chunks: pa.Array) -> pa.Array:
        words_per_chunk = list(map(self._words, chunks.to_pylist()))
        words = [word for chunk in words_per_chunk for word in chunk]
        symbols = np.array([symbol for word in words for symbol in word], np.int32)
        ids, starts = self._transduce(
            symbols, lengths_to_offsets(list(map(len, words)))
        )
        return binary_array(
            ids, starts[lengths_to_offsets(list(map(len, words_per_chunk)))]
        )

    def _transduce(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        symbols[offsets[1:] - 1] = self._at_word_end[symbols[offsets[1:] - 1]]
        ids, starts = self.transducer(symbols, offsets)
        return ids, starts * ids.itemsize

    def _words(self, text: str) -> list[list[int]]:
        """Pre-tokenize a text and return the symbol ids of each word. A special token is a single-symbol word."""
        words = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                words.append([self._special[part]])
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    list(map(self._symbols.get, word))
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _spelling(self, code_point: int) -> bytes | None:
        """Return the symbol ids for a letter within a word or whitespace before one; None if context-dependent."""
        if code_point not in self._spellings:
            char = chr(code_point)
            # Hangul jamo and a few letters outside the BMP compose with adjacent characters when normalized.
            is_letter = (
                char.isalpha()
                and code_point <= 0xFFFF
                and not 0x1100 <= code_point <= 0x11FF
            )
            words = (
                self._words(f"{'a' * is_letter}{char}a")
                if is_letter or char in string.whitespace
                else []
            )
            self._spellings[code_point] = (
                np.array(words[0][is_letter:-1], np.int32).tobytes()
                if len(words) == 1
                else None
            )
        return self._spellings[code_point]

    def _chunk_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find UTF-8 chunk boundaries: at text ends, before ASCII whitespace, and between a letter and punctuation."""
        is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        # Every non-ASCII whitespace character has one of these as its second-to-last byte.
        for byte in (0x80, 0x81, 0x9A, 0xC2):
            is_boundary[2:-1] &= data[:-2] != byte
        is_letter = (data | 0x20) - ord("a") < 26
        letter_run_ends = (
            np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
        )
        is_boundary[letter_run_ends] = self._ends_letters[data[letter_run_ends]]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)


class Decoder:
    """Incrementally decodes token ids to text, buffering at most three bytes of an incomplete UTF-8 character."""

    def __init__(self, tokenizer_path: str):
        spec = _read_tokenizer_spec(tokenizer_path)
        token_to_id = spec["model"]["vocab"] | {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        # If the tokenizer file specifies no decoder, tokens are emitted verbatim, separated by spaces.
        self._separator = b"" if spec["decoder"] else b" "
        token_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_level = spec["decoder"] and set(token) <= _CHAR_TO_BYTE.keys()
            token_bytes[token_id] = self._separator + (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())
        self._pending, self._started = b"", False

    def feed(self, ids: np.ndarray) -> str:
        """Decode the next token ids and return the characters they complete."""
        unknown_id = len(self._spellings) - 1
        data = string_buffers(
            self._spellings.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
        )[0].tobytes()
        if data and not self._started:
            data, self._started = data.removeprefix(self._separator), True
        data = self._pending + data
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        self._pending = data[consumed:]
        return text

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next text."""
        remaining, self._pending, self._started = self._pending, b"", False
        return remaining.decode(errors="replace")

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        id_lists = id_lists.fill_null([])
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        texts = []
        for row in np.split(ids, np.cumsum(id_lists.value_lengths().to_numpy())[:-1]):
            parts = [
                self.feed(row[start : start + DECODE_STEP_SIZE])
                for start in range(0, len(row), DECODE_STEP_SIZE)
            ]
            texts.append("".join(parts) + self.finish())
        return pa.array(texts, pa.string())


def _read_tokenizer_spec(tokenizer_path: str) -> dict:
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        model["type"] != "BPE",
        last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"],
        spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        *map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")),
        *(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]),
        *(re.search(r"\s|^\w+$", token["content"]) for token in spec["added_tokens"]),
    ]
    if any(unsupported):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return spec
