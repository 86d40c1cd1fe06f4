from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import jobs
from gleanery.llm.packing import assemble_sequences, pack_documents
from gleanery.llm.packing_plan import (
    integer_partitions,
    fill_gaps,
    nonnegative_least_squares,
    plan_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.support import (
    assert_dataframes_equal,
    index_by_key,
    records,
    read_table_rows,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def get_sequence_lengths(chunks, context_length):
    """Return the length of each sequence, asserting that it has no gaps and fits the context window."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]] and chunk["length"] > 0
        lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= context_length
    )
    return lengths


def test_integer_partitions_match_brute_force():
    expected = [
        c
        for n in (1, 2, 3)
        for c in combinations_with_replacement(range(17, 0, -1), n)
        if sum(c) == 17
    ]
    assert sorted(integer_partitions(17, 3, 17)) == sorted(expected)


@pytest.mark.parametrize("shape", [(20, 5), (10, 60), (1, 3)])
def test_nonnegative_least_squares_solution_is_optimal(shape):
    rng = np.random.default_rng(1)
    matrix = rng.random(shape)
    target = rng.normal(1, 1, shape[0])
    solution = nonnegative_least_squares(matrix, target)
    gradient = matrix.T @ (target - matrix @ solution)
    assert (
        solution.min() >= 0
        and gradient.max() < 1e-7
        and np.abs(gradient * solution).max() < 1e-7
    )


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)),
    st.sampled_from([40, 64, 300]),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, context_length):
    assigned_counts = Counter()
    for pattern, num_sequences in plan_sequences(histogram, context_length).items():
        assert 0 < sum(pattern) <= context_length and num_sequences > 0
        for length in pattern:
            assigned_counts[length] += num_sequences
    assert assigned_counts == histogram


def brute_force_min_sequences(lengths, context_length, sequence_lengths=()):
    """Return the minimum sequence count by trying each chunk in every existing sequence and in a new one."""
    if not lengths:
        return len(sequence_lengths)
    index_by_size = {
        size: index
        for index, size in enumerate((*sequence_lengths, 0))
        if size + lengths[0] <= context_length
    }
    candidates = [
        (*sequence_lengths[:index], size + lengths[0], *sequence_lengths[index + 1 :])
        for size, index in index_by_size.items()
    ]
    return min(
        brute_force_min_sequences(lengths[1:], context_length, candidate)
        for candidate in candidates
    )


def test_small_plans_are_within_one_sequence_of_optimal():
    cases = np.random.default_rng(1).integers(3, 17, (300, 9)).tolist()
    excess_counts = Counter(
        plan_sequences(Counter(lengths), 24).total()
        - brute_force_min_sequences(lengths, 24)
        for lengths in cases
    )
    assert excess_counts.keys() <= {0, 1} and excess_counts[0] >= 270


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)),
    st.sampled_from([0, 0.01]),
)
def test_fill_gaps_preserves_tokens_and_respects_max_padding(histogram, max_padding):
    (plan, splits), remaining_counts = fill_gaps(
        plan_sequences(histogram, 40), 40, max_padding
    ), Counter(histogram)
    for fragments, count in splits.items():
        remaining_counts[sum(fragments)] -= count
    assert min(remaining_counts.values(), default=0) >= 0
    for lengths, count in [
        *splits.items(),
        *((pattern, -count) for pattern, count in plan.items()),
    ]:
        assert min(lengths) > 0 and sum(lengths) <= 40
        for length in lengths:
            remaining_counts[length] += count
    assert not any(remaining_counts.values())
    assert (1 - max_padding) * 40 * (plan.total() - 1) <= sum(
        length * n for length, n in histogram.items()
    ) + 0.01


def test_solver_finds_optimal_packing_missed_by_best_fit():
    assert plan_sequences({51: 60, 27: 60, 26: 60, 23: 60, 37: 60, 36: 60}, 100) == {
        (51, 26, 23): 60,
        (37, 36, 27): 60,
    }


def test_packing_layout_on_sample_data(spark, data_dir, ids_of):
    chunks = records(jobs.packing_layout(spark, data_dir))
    ids_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    packed_counts = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids, start = ids_by_doc[chunk["doc_id"]], chunk["start"]
        assert (start, chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == crc32(token_ids[start : start + chunk["length"]])
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 2048 * len(
        get_sequence_lengths(chunks, 2048)
    )


def test_edge_case_rows_round_trip_through_packed_sequences(spark, ids_of):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, make_random_text(1, 9000)]),
        (None, "no id"),
        *[(50, "twice")] * 2,
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(documents(spark, rows), "ids", "length"),
        get_tokenizer_path(),
        1,
        64,
    )
    sequences = index_by_key(assemble_sequences(chunks_df, 0, 64), "sequence_id")
    restored = defaultdict(list)
    for sequence_id, length in get_sequence_lengths(
        chunks := records(chunks_df), 64
    ).items():
        assert sequences[sequence_id]["ids"][length:] == (
            [] if length.bit_count() == 1 else [0] * (64 - length)
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert chunk["offset"] in sequences[chunk["sequence_id"]]["boundaries"]
        restored[chunk["doc_id"]] += sequences[chunk["sequence_id"]]["ids"][
            chunk["offset"] :
        ][: chunk["length"]]
    assert restored == {
        doc_id: ids_of(text).tolist() * rows.count((doc_id, text))
        for doc_id, text in rows
    }
    assert_dataframes_equal(
        chunks_df,
        pack_documents(documents(spark, rows[::-1]), get_tokenizer_path(), 1, 64),
    )
    assert pack_documents(documents(spark, []), get_tokenizer_path(), 1).isEmpty()


def test_splits_only_leftover_chunks(spark, ids_of):
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(list("abcdefgh"), 139)) for _ in range(300)] + [
        "a " * 255
    ]
    chunks = records(
        pack_documents(documents(spark, texts), get_tokenizer_path(), 1, 256)
    )
    num_sequences = len(get_sequence_lengths(chunks, 256))
    restored = defaultdict(bytes)
    assert num_sequences <= 1 + (300 * 140 + 256) / 256 / 0.99
    assert (
        sum(chunk["length"] == chunk["doc_tokens"] for chunk in chunks) == num_sequences
    )
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        assert (4 * chunk["start"], 4 * chunk["length"]) == (
            len(restored[chunk["doc_id"]]),
            len(chunk["ids"]),
        )
        restored[chunk["doc_id"]] += chunk["ids"]
    assert restored == {
        doc_id: ids_of(text).tobytes() for doc_id, text in enumerate(texts)
    }
