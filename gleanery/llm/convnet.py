"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.arrays import (
    binary_array,
    hash_strings,
    mix64,
    split_words,
    string_buffers,
)

# Number of rows in the embedding table. Row 0 is reserved for padding and stays zero.
HASH_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
LEARNING_RATE = 0.05
# Minimum number of training texts that must contain a word for it to count as frequent.
MIN_DOC_FREQUENCY = 10
# A word's vector is the sum of its own embedding and that of its prefix of this length, shared by its inflections.
STEM_LENGTH = 5
# Number of words convolved per block, which bounds memory usage on long texts.
BLOCK_WORDS = 1 << 15

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters share one matrix, with the narrower ones zero-padded on the right.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)
_BYTE_NORMALIZATION_TABLE = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)]
    + [*range(128, 256)],
    np.uint8,
)
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—· "


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's (word, stem) embedding indices, one pair per word, ignoring case and punctuation."""
    data, offsets = string_buffers(texts)
    words = split_words(
        binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(pa.large_string())
    )
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    hashes = [
        hash_strings(normalized),
        mix64(hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))),
    ]
    rows = (np.column_stack(hashes) % (HASH_BUCKETS - 1) + 1).astype(np.int32)
    return np.split(rows.take(words.codes, axis=0), words.offsets[1:-1])


@dataclass
class ConvNet:
    """A text CNN: embeddings, convolutions of several widths, ReLU, global max pooling and a sigmoid output."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int = 0
    ) -> ConvNet:
        """Minimize log loss with AdaGrad, one text per step, rounding ``steps`` up to a whole number of epochs."""
        rng = np.random.default_rng(seed)
        positive_rate = (labels.sum() + 0.5) / (len(labels) + 2)
        model = cls(
            embeddings=_init_embeddings(texts, labels, positive_rate, rng),
            filters=(rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK).astype(
                np.float32
            ),
            filter_bias=np.full(len(_FILTER_MASK), 0.01, np.float32),
            weights=np.full(len(_FILTER_MASK), 0.3, np.float32),
            bias=np.array([math.log(positive_rate / (1 - positive_rate))], np.float32),
        )
        accumulators = defaultdict(lambda: np.float32(0.01))
        # A large initial accumulator prevents overfitting to the rare words of a single text.
        row_accumulators = np.full(HASH_BUCKETS, 10, np.float32)
        for _ in range(math.ceil(steps / len(texts)) if texts else 0):
            for index in rng.permutation(len(texts)):
                gradients, rows, row_gradients = model.gradients(
                    texts[index], int(labels[index])
                )
                for name, gradient in gradients.items():
                    accumulators[name] += gradient**2
                    vars(model)[name] -= (
                        LEARNING_RATE * gradient / np.sqrt(accumulators[name])
                    )
                np.add.at(row_accumulators, rows, (row_gradients**2).mean(axis=1))
                np.subtract.at(
                    model.embeddings,
                    rows,
                    LEARNING_RATE
                    * row_gradients
                    / np.sqrt(row_accumulators[rows, None]),
                )
                model.embeddings[0] = 0
        return model

    def probability(self, words: np.ndarray) -> float:
        return self._output(self._pool(words)[0])

    def gradients(
        self, words: np.ndarray, label: int
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Return the log loss gradients: dense ones by parameter name, then embedding rows and their gradients."""
        pooled, positions = self._pool(words)
        error = np.float32(self._output(pooled) - label)
        conv_gradients = error * self.weights * (pooled > 0)
        rows = _pad_words(words)[positions[:, None] + np.arange(_MAX_FILTER_WIDTH)]
        inputs = self.embeddings[rows].sum(axis=2).reshape(self.filters.shape)
        dense_gradients = {
            "filters": conv_gradients[:, None] * inputs * _FILTER_MASK,
            "filter_bias": conv_gradients,
            "weights": error * pooled,
            "bias": error,
        }
        return (
            dense_gradients,
            rows.ravel(),
            (conv_gradients[:, None] * self.filters)
            .reshape(-1, EMBEDDING_DIM)
            .repeat(2, axis=0),
        )

    def _pool(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and its position."""
        padded = _pad_words(words)
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        positions = np.zeros(len(filter_ids), np.int64)
        for start in range(0, len(words), BLOCK_WORDS):
            word_ids, stem_ids = padded[
                start : min(start + BLOCK_WORDS, len(words)) + _MAX_FILTER_WIDTH
            ].T
            vectors = self.embeddings.take(word_ids, axis=0) + self.embeddings.take(
                stem_ids, axis=0
            )
            feature_maps = (
                self.filters
                @ np.hstack(
                    [
                        vectors[offset : offset - _MAX_FILTER_WIDTH]
                        for offset in range(_MAX_FILTER_WIDTH)
                    ]
                ).T
            )
            block_argmax = feature_maps.argmax(axis=1)
            block_max = feature_maps[filter_ids, block_argmax] + self.filter_bias
            pooled, positions = np.maximum(pooled, block_max), np.where(
                block_max > pooled, start + block_argmax, positions
            )
        return pooled, positions

    def _output(self, pooled: np.ndarray) -> float:
        return 0.5 + 0.5 * math.tanh(float(self.weights @ pooled + self.bias[0]) / 2)


def _pad_words(words: np.ndarray) -> np.ndarray:
    return np.concatenate([words, np.zeros((_MAX_FILTER_WIDTH, 2), np.int32)])


def _init_embeddings(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    positive_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Initialize frequent words with small random vectors and the rest with zeros, so unseen words have no effect.

    Max pooling propagates gradients to few positions, so training would be slow to find one predictive word in a
    thousand. The first component is therefore seeded with a score from 0 to 2 that measures how overrepresented
    the word is in positive texts.
    """
    counts = np.zeros((2, HASH_BUCKETS))
    for words, label in zip(texts, labels):
        counts[label, words] += 1
    doc_freq = counts.sum(axis=0)
    expected = np.maximum(doc_freq, 1) * np.array(
        [[1 - positive_rate], [positive_rate]]
    )
    log_likelihood_ratio = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=0
    )
    lift = np.maximum(counts[1] / (doc_freq + 1) - positive_rate, 0) / (
        1 - positive_rate
    )
    embeddings = np.zeros((HASH_BUCKETS, EMBEDDING_DIM), np.float32)
    embeddings[doc_freq >= MIN_DOC_FREQUENCY] = rng.normal(
        0, 0.02, (np.count_nonzero(doc_freq >= MIN_DOC_FREQUENCY), EMBEDDING_DIM)
    )
    embeddings[:, 0] += (
        2
        * lift**2
        * np.clip(
            log_likelihood_ratio - math.log(1 + np.count_nonzero(doc_freq > 1)), 0, 1
        )
    )
    return embeddings
