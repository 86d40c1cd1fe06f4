import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gleanery.llm import hyperminhash, jobs
from gleanery.llm.hyperminhash import (
    estimate_jaccard,
    may_reach_similarity,
    register_matrix,
    sketch_texts,
)
from gleanery.llm.near_duplicates import (
    MIN_BANDS,
    Likeness,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, read_table_rows


def brute_force_groups(rows, size):
    sets = []
    for doc_id, text in rows:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - size + 1, bool(words)))
        sets.append((doc_id, {tuple(words[start : start + size]) for start in starts}))
    group = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(
        [row for row in sets if row[0] is not None and row[1]], 2
    ):
        if group[a] is not group[b] and 100 * (common := len(left & right)) >= 80 * (
            len(left) + len(right) - common
        ):
            group.update(dict.fromkeys(both := group[a] | group[b], both))
    return [
        (doc_id, len(shingles), min(group[doc_id]), doc_id == min(group[doc_id]))
        for doc_id, shingles in sets
    ]


def apply_random_edits(text, edits, seed):
    words, draw = text.split(), random.Random(seed)
    for place in draw.sample(range(len(words)), edits):
        words[place] = f"edit{draw.random()}"
    return " ".join(words)


def make_overlapping_sketches(common, own, pairs):
    def side(name):
        words = [*(f"c{i}" for i in range(common)), *(f"{name}{i}" for i in range(own))]
        texts = pa.array(
            [" ".join(f"{pair}{word}" for word in words) for pair in range(pairs)]
        )
        return register_matrix(sketch_texts(texts, 1).field("registers"))

    return side("a"), side("b")


@pytest.mark.parametrize(
    ("common", "own"), [(0, 1500), (20, 10), (1000, 500), (1600, 200)]
)
def test_the_estimate_is_unbiased(common, own):
    estimates, _ = estimate_jaccard(*make_overlapping_sketches(common, own, 200), 1.0)
    assert estimates.mean() == pytest.approx(
        common / (common + 2 * own), abs=4 * estimates.std() / 200**0.5
    )


@pytest.mark.parametrize("own", [1, 5, 40])
def test_pairs_at_the_limit_pass_the_bands_and_the_estimate(own):
    (left, right), (bands, rows) = (
        make_overlapping_sketches(8 * own, own, 2000),
        Likeness().banding,
    )
    assert (left == right)[:, : bands * rows].reshape(-1, bands, rows).all(axis=2).sum(
        axis=1
    ).min() >= MIN_BANDS
    assert may_reach_similarity(0.8, left, right, np.ones(len(left))).all()


def test_families_chains_and_odd_rows_in_tiny_tiles(spark):
    base = make_random_text(1, 150)
    passage = make_random_text(2, 100)
    chain = make_random_text(3, 400).split()
    long = make_random_text(4, 200_000)
    texts = [apply_random_edits(base, 1 + seed % 6, seed) for seed in range(120)] + [
        base
    ] * 40
    texts += [
        apply_random_edits(make_random_text(5, 100), 2, seed) for seed in range(60)
    ]
    texts += [
        f"{passage} {make_random_text(100 + seed, 5 + seed)}" for seed in range(80)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(chain[:count]) for count in (8, 9, 11)] + [long, long[50:]]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b",
        "a  B\n",
        "a b c",
    ]
    random.Random(1).shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (0, texts[5]),
        (None, base),
        (900, make_random_text(6, 50)),
        (900, make_random_text(7, 50)),
    ]
    rows += [(901, make_random_text(6, 51)), (902, make_random_text(7, 50))]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "node", "bucket")
    assert_rows(near_duplicate_groups(docs, tile_nodes=8), brute_force_groups(rows, 5))


def test_texts_whose_hashes_collide_are_not_linked(spark, monkeypatch):
    def by_length(words):
        return pc.binary_length(words).to_numpy().astype(np.uint64)

    # With a hash that knows only a word's length, all these texts get one fingerprint and one sketch.
    by_length.__module__ = hyperminhash.__name__
    monkeypatch.setattr(hyperminhash, "hash_strings", by_length)
    rows = list(enumerate(["aa b", "cc d", "AA  b", "aa b", "cc d", "CC d", "ee f"]))
    assert (
        len(
            sketch_texts(pa.array([text for _, text in rows]), 5)
            .field("fingerprint")
            .unique()
        )
        == 1
    )
    assert_rows(
        near_duplicate_groups(documents(spark, rows)), brute_force_groups(rows, 5)
    )


def test_of_rows_equal_in_id_and_text_the_least_stays(spark):
    docs = documents(
        spark,
        [(1, "a", "z"), (1, "a", "b"), (1, "a", "c")],
        "doc_id bigint, text string, source string",
    )
    assert_rows(drop_near_duplicates(docs), [(1, "a", "b")])


def test_an_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_the_sample(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert_rows(jobs.duplicate_groups(spark, data_dir), brute_force_groups(rows, 4))


def test_limits_that_the_sketch_cannot_serve_are_refused():
    with pytest.raises(ValueError, match="min_percent"):
        Likeness(min_percent=10)
