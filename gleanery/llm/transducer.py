"""Byte pair encoding (BPE) merges as a left-to-right transducer with bounded lookahead.

Later symbols can only affect earlier tokens within a distance that depends solely on the merge list
(Berglund and van der Merwe, 2023). The transducer computes that lookahead, keeps a sliding window of about
twice as many symbols per word, and emits a token once it is outside the lookahead or the word has ended.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pandas as pd

from gleanery.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)

# Windows of up to this many symbols are common enough to vectorize, by merging them as the columns of a matrix.
MATRIX_SYMBOLS = 32


def required_lookahead(
    merges: Sequence[tuple[str, str]], width: Callable[[str], int] = len
) -> int:
    """Return how many trailing symbols of a prefix may be tokenized differently once more symbols are appended.

    Apply the merges in rank order to both the prefix and the whole word. The results agree up to a boundary that
    starts at the end of the prefix and moves back over a token only when a merge joins that token to the next one.
    ``max_distance[token]`` is the furthest back the boundary can be while ``token`` immediately follows it.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_distance: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"The merge of {left!r} and {right!r} ranks before a merge that makes one of them."
            )
        max_distance[left] = max(
            max_distance.get(left, 0), max_distance.get(right, 0) + width(left)
        )
        max_distance[left + right] = max(
            max_distance.get(left + right, 0), max_distance[left]
        )
    return max(max_distance.values(), default=0)


class Transducer:
    """Tokenizes a batch of words together, reading at most ``capacity`` symbols of each word at a time."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[tuple[str, str]],
        word_end: str = "",
    ):
        def token_width(token: str) -> int:
            return len(token.removesuffix(word_end))

        self.lookahead = required_lookahead(merges, token_width)
        self._rules = np.array(
            [[vocabulary[part] for part in (*pair, "".join(pair))] for pair in merges],
            np.int32,
        )
        self._widths = np.ones(max(vocabulary.values()) + 1, np.int32)
        self._widths[self._rules[:, 2]] = [
            token_width(left + right) for left, right in merges
        ]
        self.capacity = 2 * self.lookahead + int(self._widths.max())

    def __call__(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the words delimited by ``offsets`` and return the tokens and their per-word offsets."""
        tokens = np.full(len(symbols), -1, np.int32)
        for positions, stable_tokens in self.steps(symbols, offsets):
            tokens[positions] = stable_tokens
        return tokens[tokens >= 0], lengths_to_offsets(
            segment_sums(tokens >= 0, offsets)
        )

    def steps(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of the tokens that become stable each time the windows advance."""
        starts, ends = offsets[:-1], offsets[1:]
        while len(starts):
            sizes = np.minimum(ends - starts, self.capacity)
            tokens, counts = self.merge(symbols[concat_ranges(starts, sizes)], sizes)
            word_ids = lengths_to_segment_ids(counts)
            widths = self._widths[tokens]
            token_ends = (
                np.cumsum(widths) + (starts - lengths_to_offsets(sizes)[:-1])[word_ids]
            )
            is_stable = (
                token_ends
                <= np.where(
                    starts + sizes < ends, starts + sizes - self.lookahead, ends
                )[word_ids]
            )
            yield (token_ends - widths)[is_stable], tokens[is_stable]
            starts = starts + segment_sums(
                widths * is_stable, lengths_to_offsets(counts)
            )
            starts, ends = starts[starts < ends], ends[starts < ends]

    def merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and token counts of contiguous windows. Merges apply in rank order, leftmost on ties."""
        tokens = symbols.copy()
        counts = sizes.copy()
        offsets = lengths_to_offsets(sizes)
        for window in np.flatnonzero(sizes > MATRIX_SYMBOLS):
            merged = self._merge_list(
                symbols[offsets[window] : offsets[window + 1]].tolist()
            )
            tokens[offsets[window] :][: len(merged)], counts[window] = merged, len(
                merged
            )
        for windows, merged in self._merge_matrices(symbols, offsets):
            (
                tokens[offsets[windows] + np.arange(len(merged))[:, None]],
                counts[windows],
            ) = merged, len(merged)
        return tokens[concat_ranges(offsets[:-1], counts)], counts

    def _merge_list(self, tokens: list[int]) -> list[int]:
        get_rank = self._rank_by_pair.get
        no_merge_rank = len(self._rules)
        ranks = list(map(get_rank, pairwise(tokens), repeat(no_merge_rank)))
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(best_rank)
            del ranks[pos], tokens[pos + 1]
            tokens[pos] = merged = self._rules.item(best_rank, 2)
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), no_merge_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), no_merge_rank)
        return tokens

    def _merge_matrices(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short windows in batches of decreasing size, yielding finished window indices and their tokens.

        Each iteration applies one merge to every window of the current size, so they can be batched with the
        windows that started out one symbol shorter.
        """
        sizes = np.diff(offsets)
        max_size = sizes.max(where=sizes <= MATRIX_SYMBOLS, initial=1)
        windows, tokens, ranks = (
            np.empty(shape, np.int32) for shape in (0, (max_size, 0), (max_size - 1, 0))
        )
        for size in range(max_size, 1, -1):
            positions = np.arange(size, dtype=np.int32)[:, None]
            new_windows = np.flatnonzero(sizes == size)
            new_tokens = symbols[offsets[new_windows] + positions]
            windows, tokens = np.append(windows, new_windows), np.hstack(
                [tokens, new_tokens]
            )
            ranks = np.hstack([ranks, self._ranks(new_tokens[:-1], new_tokens[1:])])
            best_rank, merge_pos = np.divmod(
                (ranks * MATRIX_SYMBOLS + positions[:-1]).min(axis=0), MATRIX_SYMBOLS
            )
            done, active = np.flatnonzero(
                best_rank == len(self._rules)
            ), np.flatnonzero(best_rank < len(self._rules))
            yield windows[done], tokens.take(done, axis=1)
            windows, best_rank, merge_pos, tokens, ranks = (
                array.take(active, -1)
                for array in (windows, best_rank, merge_pos, tokens, ranks)
            )
            tokens, ranks = _drop_entry_per_column(
                tokens, merge_pos
            ), _drop_entry_per_column(ranks, merge_pos)
            tokens[merge_pos, np.arange(len(merge_pos))] = self._rules[best_rank, 2]
            for pair_pos in (merge_pos - 1, merge_pos):
                columns = np.flatnonzero((pair_pos >= 0) & (pair_pos < size - 2))
                flat_indices = pair_pos[columns] * len(merge_pos) + columns
                ranks.put(
                    flat_indices,
                    self._ranks(
                        tokens.take(flat_indices),
                        tokens.take(flat_indices + len(merge_pos)),
                    ),
                )
        yield windows, tokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the number of merges if the pair has no merge rule."""
        indices = self._pair_index.get_indexer(
            (left.astype(np.int64) * len(self._widths) + right).ravel()
        )
        return (
            np.minimum(indices.astype(np.uint32), len(self._rules))
            .view(np.int32)
            .reshape(left.shape)
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._rules[:, :2] @ np.array([len(self._widths), 1]))

    @cached_property
    def _rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self._rules.tolist())
        }


def _drop_entry_per_column(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Remove one entry from each column, at the row index given in ``rows``."""
    return matrix[1:] + (matrix[:-1] - matrix[1:]) * (
        np.arange(len(matrix) - 1, dtype=np.int32)[:, None] < rows
    )
