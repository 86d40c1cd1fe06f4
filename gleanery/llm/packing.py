"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import let
from gleanery.llm.arrays import string_buffers
from gleanery.llm.bpe import encode_to_binary
from gleanery.llm.frames import map_slices
from gleanery.llm.packing_plan import Pattern, fill_gaps, plan_sequences
from gleanery.operators.ordering import with_row_number
from gleanery.session import broadcast_if_small, materialize_parquet
from gleanery.sources.tables import create_lookup_table

# Minimum block count and maximum block size used when assigning row numbers to pieces of the same length.
_MIN_BLOCKS = 64
_PIECES_PER_BLOCK = 1_000_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 2048,
    max_padding: float = 0.01,
    payload: Callable[[Column], Column] = lambda ids: ids.alias("ids"),
) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece to a sequence.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``eos_id`` is appended to each document, so a null or empty text yields only that token. Every row is packed,
    regardless of ``doc_id``. Each token belongs to exactly one piece; ``start`` is the piece's position in the
    document and ``offset`` its position in the sequence. Sequences are numbered from 0, have no gaps, and contain
    at most ``window`` tokens.

    Documents longer than ``window`` are split. If the padding ratio would exceed ``max_padding``, just enough of
    the least-filled sequences are removed, and their pieces are split to fill the free space in the others.
    Empty input returns no rows.

    ``ids`` contains little-endian 32-bit token ids. To shuffle less data, pass a ``payload`` that maps them to a
    smaller named column, such as a checksum. Only the length histogram is collected to the driver.
    """
    ids = F.concat(
        encode_to_binary(F.col("text"), tokenizer_path),
        F.lit(eos_id.to_bytes(4, "little")),
    )
    pieces = materialize_parquet(
        _split_into_windows(docs.select("doc_id", ids.alias("ids")), window)
    )
    histogram = Counter(dict(pieces.groupBy("length").count().collect()))
    plan, splits = fill_gaps(plan_sequences(histogram, window), window, max_padding)
    num_blocks = (
        _MIN_BLOCKS
        + (max(histogram.values(), default=0) + splits.total()) // _PIECES_PER_BLOCK
    )
    pieces = _split_leftovers(pieces, splits, num_blocks) if splits else pieces
    return _place(
        pieces.select("doc_id", "start", "length", payload(F.col("ids")), "doc_tokens"),
        plan,
        num_blocks,
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 2048) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into ``sequence_id, length, boundaries, ids`` rows.

    ``boundaries`` contains the piece offsets, for building an attention mask. ``ids`` is padded to ``window``
    unless its length is a power of two, so that sequences can be batched directly.
    """

    def unpack_token_ids(binaries: pa.Array) -> pa.Array:
        data, offsets = string_buffers(binaries)
        return pa.ListArray.from_arrays(offsets // 4, data.view(np.int32))

    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    return (
        pieces.withColumn(
            "ids", map_slices(F.col("ids"), unpack_token_ids, "array<int>")
        )
        .groupBy("sequence_id")
        .agg(F.sum("length").cast("int").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "parts.offset AS boundaries",
            f"flatten(parts.ids) || array_repeat({pad_id}, if(bit_count(length) = 1, 0, {window} - length)) AS ids",
        )
    )


def _split_into_windows(tokens_df: DataFrame, window: int) -> DataFrame:
    """Split each document into pieces of ``window`` tokens, followed by any remainder."""
    num_tokens = F.col("doc_tokens")

    def split_ids(ids: Column) -> Column:
        def build_piece(start: Column) -> Column:
            piece_ids = F.substring(ids, (4 * start + 1).cast("int"), 4 * window).alias(
                "ids"
            )
            return F.struct(
                start.alias("start"),
                F.least(F.lit(window), num_tokens - start).alias("length"),
                piece_ids,
            )

        return F.transform(
            F.sequence(F.lit(0), num_tokens - 1, F.lit(window)), build_piece
        )

    # Slice before exploding to avoid copying a long document in full for each of its pieces.
    sized_df = tokens_df.withColumn("doc_tokens", F.expr("length(ids) div 4"))
    return sized_df.select(
        "doc_id", F.inline(let(F.col("ids"), split_ids)), "doc_tokens"
    )


def _split_leftovers(
    pieces: DataFrame, splits: Counter[Pattern], num_blocks: int
) -> DataFrame:
    """Split the given number of pieces by each pattern in ``splits``. Pieces of other lengths are unchanged."""
    rows, assigned_counts = [], Counter()
    for fragments, count in sorted(splits.items()):
        parts = list(zip(accumulate(fragments, initial=0), fragments))
        rows.append((sum(fragments), assigned_counts[sum(fragments)] + 1, count, parts))
        assigned_counts[sum(fragments)] += count
    is_affected = F.col("length").isin(*assigned_counts)
    joined_df = _join_rank_ranges(
        pieces.filter(is_affected),
        rows,
        "parts array<struct<skip: bigint, part: bigint>>",
        num_blocks,
    )
    fragments = joined_df.selectExpr(
        "*", "inline(coalesce(parts, array(struct(0L AS skip, length AS part))))"
    ).selectExpr(
        "doc_id",
        "start + skip",
        "part",
        "substring(ids, int(4 * skip + 1), int(4 * part))",
        "doc_tokens",
    )
    return pieces.filter(~is_affected).union(
        materialize_parquet(fragments.toDF(*pieces.columns))
    )


def _place(pieces: DataFrame, plan: Counter[Pattern], num_blocks: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its rank among pieces of the same length."""
    slots = list(_slot_ranges(plan))
    return _join_rank_ranges(
        pieces,
        slots,
        "each bigint, first_sequence bigint, first_offset bigint",
        num_blocks,
    ).selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def _join_rank_ranges(
    pieces: DataFrame, rows: list[tuple], extra_schema: str, num_blocks: int
) -> DataFrame:
    """Rank pieces within each length, and left join each to the lookup row whose range contains its ``rank``."""
    lookup_df = create_lookup_table(
        pieces.sparkSession,
        rows,
        f"size bigint, first_rank bigint, slots bigint, {extra_schema}",
    )
    block = F.pmod(F.xxhash64("doc_id", "start"), num_blocks)
    ranked_df = with_row_number(pieces, ["length"], pieces.columns, "rank", block=block)
    in_range = F.expr(
        "length = size AND rank >= first_rank AND rank < first_rank + slots"
    )
    return ranked_df.join(broadcast_if_small(lookup_df, len(rows)), in_range, "left")


def _slot_ranges(plan: Counter[Pattern]) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield the rank range that fills its slots and the first slot's position."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            yield length, assigned_counts[
                length
            ] + 1, per_sequence * num_sequences, per_sequence, first_sequence, offset
            assigned_counts[length] += per_sequence * num_sequences
            offset += per_sequence * length
        first_sequence += num_sequences
