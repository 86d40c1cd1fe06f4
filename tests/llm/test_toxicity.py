import math
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import convnet, jobs
from gleanery.llm.convnet import ConvNet, hash_words
from gleanery.llm.toxicity import (
    assess_toxicity,
    fit_classifier,
    fit_language_thresholds,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows,
    frame,
    index_by_key,
    records,
    read_table_rows,
    write_table,
)

SCHEMA = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"


@pytest.fixture
def random_model():
    model = ConvNet.fit([], np.empty(0), 0)
    model.embeddings[1:] = np.random.default_rng(1).normal(
        0, 0.1, model.embeddings[1:].shape
    )
    return ConvNet(
        **{name: values.astype(float) for name, values in vars(model).items()}
    )


def test_gradients_match_finite_differences(random_model):
    (words,) = hash_words(pa.array([make_random_text(1, 12)]))
    dense_gradients, embedding_rows, row_gradients = random_model.gradients(words, 0)
    cases = [("weights", 3), ("filter_bias", 9), ("filters", (20, 17))]
    expected = [dense_gradients[name][index] for name, index in cases] + [
        row_gradients[embedding_rows == embedding_rows[0], 2].sum()
    ]
    for (name, index), gradient in zip(
        [*cases, ("embeddings", (embedding_rows[0], 2))], expected
    ):
        loss_before = -math.log(1 - random_model.probability(words))
        vars(random_model)[name][index] += 1e-6
        assert (
            -math.log(1 - random_model.probability(words)) - loss_before
        ) / 1e-6 == pytest.approx(gradient, abs=1e-4)


def test_score_is_independent_of_block_size(random_model, monkeypatch):
    (words,) = hash_words(pa.array([make_random_text(2, 100)]))
    expected = random_model.probability(words)
    monkeypatch.setattr(convnet, "BLOCK_WORDS", 3)
    assert random_model.probability(words) == pytest.approx(expected)


def test_wide_filters_learn_word_order():
    rng, labels = random.Random(1), np.arange(500) % 2
    filler = [
        " ".join(rng.choices(make_random_text(3, 30).split(), k=4)) for _ in range(501)
    ]
    phrases = ["wrong you", "you wrong"]
    texts = hash_words(
        pa.array(
            [
                f"{filler[i]} {phrases[label]} {filler[i + 1]}"
                for i, label in enumerate(labels)
            ]
        )
    )
    model = ConvNet.fit(texts[:400], labels[:400], 3000)
    assert (
        np.mean(
            [round(model.probability(words)) for words in texts[400:]] == labels[400:]
        )
        > 0.95
    )


def test_score_matches_naive_forward_pass(random_model):
    (words,), log_odds = (
        hash_words(pa.array([make_random_text(4, 25)])),
        random_model.bias[0],
    )
    vectors = [
        random_model.embeddings[word_hash] + random_model.embeddings[stem_hash]
        for word_hash, stem_hash in words
    ]
    for filter_index, width in enumerate(
        np.repeat(convnet.FILTER_WIDTHS, convnet.FILTERS_PER_WIDTH)
    ):
        kernel = random_model.filters[filter_index].reshape(-1, convnet.EMBEDDING_DIM)[
            :width
        ]
        max_activation = max(
            sum(map(np.dot, kernel, vectors[start:])) for start in range(len(vectors))
        )
        log_odds += random_model.weights[filter_index] * max(
            max_activation + random_model.filter_bias[filter_index], 0
        )
    assert random_model.probability(words) == pytest.approx(
        1 / (1 + math.exp(-log_odds))
    )


def test_language_thresholds_match_grid_search_with_shrinkage(spark):
    def find_best_threshold(rows):
        thresholds_by_f1 = defaultdict(list)
        for step in range(100):
            flagged = [toxic for _, score, toxic in rows if score >= step / 100]
            thresholds_by_f1[
                2 * sum(flagged) / (len(flagged) + sum(row[2] for row in rows)),
                -len(flagged),
            ].append(step / 100)
        return np.mean(thresholds_by_f1[max(thresholds_by_f1)])

    rng = random.Random(1)
    language_specs = {"low": (300, 0.4), None: (80, 1.0), "rare": (5, 0.7)}
    expected = []
    rows_by_language = {
        lang: [
            (
                lang,
                max_score * rng.betavariate(2 + 5 * (i % 5 == 0), 4),
                int(i % 5 == 0),
            )
            for i in range(size)
        ]
        for lang, (size, max_score) in language_specs.items()
    }
    rows = [*sum(rows_by_language.values(), []), ("clean", 1.0, 0)]
    for lang, lang_rows in rows_by_language.items():
        expected.append(
            (
                lang,
                (
                    len(lang_rows) // 5 * find_best_threshold(lang_rows)
                    + 10 * find_best_threshold(rows)
                )
                / (len(lang_rows) // 5 + 10),
            )
        )
    thresholds_df, pooled_threshold = fit_language_thresholds(
        frame(spark, rows, "lang string, score double, toxic int"), 10
    )
    assert_rows(
        thresholds_df, [(lang, float(threshold)) for lang, threshold in expected]
    )
    assert pooled_threshold == pytest.approx(find_best_threshold(rows))


def test_handles_edge_case_rows(spark):
    # "zorkish" is a placeholder for a toxic word.
    rows = [
        (i, f"{make_random_text(i, 30)} {'Zorkish!' * (i % 4 == 0)}", None)
        for i in range(120)
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(120)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 0),
        (999, 1),
    ]
    rows += [(200 + i, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[0],
        (None, f"{make_random_text(500, 100_000)} zorkish", "xx"),
        (None, make_random_text(501, 100_000), "xx"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, SCHEMA), "score", "toxic", "draw"
    )
    result = records(assess_toxicity(docs, frame(spark, labels, LABELS)))
    assert len(result) == len(rows) and all(0 <= row["score"] <= 1 for row in result)
    assert Counter(row["doc_id"] for row in result if row["flagged"]) == Counter(
        [0, None, *range(0, 120, 4)]
    )


def test_handles_empty_labels_and_documents(spark):
    docs = documents(spark, [(1, "text", "en")], SCHEMA)
    empty_labels_df = frame(spark, [], LABELS)
    assert not assess_toxicity(docs, empty_labels_df).first()["flagged"]
    assert assess_toxicity(documents(spark, [], SCHEMA), empty_labels_df).isEmpty()


def test_training_excludes_text_exceeding_max_bytes(spark):
    model, _ = fit_classifier(
        frame(spark, [(make_random_text(1, 100), 1)], "text string, toxic int"),
        max_rows=10,
        max_bytes=50,
    )
    assert not model.embeddings.any()


def test_classifies_held_out_documents_without_label_leakage(
    spark, large_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = index_by_key(jobs.toxicity_scores(spark, large_dir), "doc_id")
    assert {
        doc_id for doc_id in true_labels if rows[doc_id]["held_out"]
    } == held_out_ids
    language_thresholds = {
        (row["lang"], rows[row["doc_id"]]["threshold"])
        for row in read_table_rows(large_dir, "documents")
    }
    assert (
        len(language_thresholds)
        == len(dict(language_thresholds))
        == len({threshold for _, threshold in language_thresholds} - {0.5})
    )
    true_positives = sum(
        rows[doc_id]["predicted"] & true_labels[doc_id] for doc_id in held_out_ids
    )
    assert (
        2
        * true_positives
        / sum(
            rows[doc_id]["predicted"] + true_labels[doc_id] for doc_id in held_out_ids
        )
        > 0.9
    )

    write_table(
        tmp_path,
        "labels",
        [
            (doc_id, 0, toxic ^ (doc_id in held_out_ids))
            for doc_id, toxic in true_labels.items()
        ],
    )
    text_only_rows = [
        (row["doc_id"], row["text"])
        for row in reversed(read_table_rows(large_dir, "documents"))
    ]
    rescored_df = jobs.toxicity_scores(
        spark, write_table(tmp_path, "documents", text_only_rows)
    )
    assert_rows(
        rescored_df.select("doc_id", "score"),
        [(doc_id, row["score"]) for doc_id, row in rows.items()],
        1e-6,
    )
