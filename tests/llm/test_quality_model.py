import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm.jobs import quality_scores
from gleanery.llm.quality_model import explain_quality, fit_quality_rules, score_quality
from gleanery.llm.rule_ensemble import Condition, RuleEnsemble, lasso_path
from gleanery.llm.text_statistics import STATISTICS, measure_texts
from gleanery.sources.warehouse import Warehouse
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    frame,
    index_by_key,
    get_physical_plan,
    records,
    read_table_rows,
    write_table,
)


def reference_statistics(text):
    def ratio(count, items):
        return count / len(items) if items else 0

    words = split_words(text)
    lines = [
        line.strip(" \t\v\f\r")
        for line in (text or "").split("\n")
        if split_words(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    characters = "".join(words)
    return {
        "words": len(words),
        "word_length": ratio(len(characters), words),
        "lines": len(lines),
        "line_length": ratio(len(words), lines),
        "capital_share": ratio(
            sum(c in string.ascii_uppercase for c in characters), characters
        ),
        "digit_share": ratio(sum(c in string.digits for c in characters), characters),
        "punctuation_share": ratio(
            sum(c in ".,;:?'\"()-" for c in characters), characters
        ),
        "symbol_share": ratio(
            sum(c in "!#$%&*+/<=>@[\\]^_`{|}~" for c in characters), characters
        ),
        "non_ascii_share": ratio(sum(not c.isascii() for c in characters), characters),
        "short_word_share": ratio(sum(len(word) <= 3 for word in words), words),
        "long_word_share": ratio(sum(len(word) >= 20 for word in words), words),
        "shouted_word_share": ratio(sum(map(str.isupper, words)), words),
        "letterless_word_share": ratio(
            sum(not any(map(str.isalpha, word)) for word in words), words
        ),
        "sentence_end_share": ratio(sum(word.endswith(".") for word in words), words),
        "distinct_word_share": ratio(len(set(words)), words),
        "top_word_share": ratio(max(Counter(words).values(), default=0), words),
        "repeated_trigram_share": ratio(len(trigrams) - len(set(trigrams)), trigrams),
        "repeated_line_share": ratio(len(lines) - len(set(lines)), lines),
    }


@pytest.mark.parametrize(
    "texts",
    [
        [None],
        ["", " \n"],
        [
            *EDGE_CASE_TEXTS,
            "a b c\n a b c \n\nBUY!! 12. " + "x" * 20,
            make_random_text(1, 9000) * 2,
        ],
    ],
)
def test_statistics_match_reference(texts):
    actual = measure_texts(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert actual == [pytest.approx(reference_statistics(text)) for text in texts]


def test_lasso_weights_match_proximal_gradient_descent():
    rng = np.random.default_rng(0)
    matches = np.vstack([np.ones(400, bool), rng.random((12, 400)) < 0.4])
    labels = rng.random(400) < 1 / (1 + np.exp(1 - 3.0 * matches[1] + 2.0 * matches[2]))
    for penalty, actual in zip(
        [0.03, 0.003], lasso_path(matches, labels, [0.03, 0.003])
    ):
        weights = np.zeros(13)
        l1_penalties = np.append(0, np.full(12, penalty))
        for _ in range(5000):
            weights -= matches @ (1 / (1 + np.exp(-weights @ matches)) - labels) / 400
            weights -= weights.clip(-l1_penalties, l1_penalties)
        assert (
            actual == pytest.approx(weights, abs=0.01)
            and ((actual == 0) == (weights == 0)).all()
        )


def test_recovers_synthetic_rules_and_scores_without_python_udfs(spark):
    rng = np.random.default_rng(1)
    features = rng.random((4000, 4))
    true_labels = (features[:, 0] > 0.3) & (features[:, 1] <= 0.6) | (
        features[:, 2] > 0.9
    )
    model = RuleEnsemble.fit(
        features[:3000], (true_labels ^ (rng.random(4000) < 0.05))[:3000], "abcd"
    )
    holdout_df = frame(
        spark, features[3000:].tolist(), "a double, b double, c double, d double"
    ).coalesce(1)
    scored_df = holdout_df.select(model.probability(F.struct("*")).alias("score"))
    scores = scored_df.toArrow()["score"].to_numpy()
    log_odds = [
        model.intercept
        + sum(
            w
            for rule, w in model.weights.items()
            if all(c.holds(row[c.place]) for c in rule)
        )
        for row in features[3000:]
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(log_odds))))
    assert ((scores > 0.5) == true_labels[3000:]).mean() > 0.98
    assert len(model.describe()) < 40 and "Python" not in get_physical_plan(scored_df)


def test_job_classifies_held_out_documents_accurately(spark, large_dir):
    rows = index_by_key(quality_scores(spark, large_dir), "doc_id")
    assert rows.keys() == {
        row["doc_id"] for row in read_table_rows(large_dir, "documents")
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows.values()
    )
    labelled_rows = [
        (row["quality"], rows[row["doc_id"]])
        for row in read_table_rows(large_dir, "labels")
    ]
    for quality in (0, 1):
        is_correct = [
            row["predicted"] == label
            for label, row in labelled_rows
            if row["held_out"] and label == quality
        ]
        assert np.mean(is_correct) > 0.97


def make_labelled_corpus(count):
    """Return ``(doc_id, text, label)`` rows of random text (label 1) or a single repeated word (label 0)."""
    return [
        (i, make_random_text(i, 60) if i % 4 else f"buy{i} " * 60, int(i % 4 > 0))
        for i in range(count)
    ]


def test_held_out_labels_and_other_columns_do_not_leak_into_scores(spark, tmp_path):
    results = []
    for flip in (0, 1):
        corpus, input_dir = make_labelled_corpus(80), tmp_path / str(flip)
        write_table(
            input_dir,
            "documents",
            [(i, text, f"{flip * label}", f"{flip}") for i, text, label in corpus],
        )
        labels = [
            (i, label ^ (flip * (zlib.crc32(b"%d" % i) % 5 == 0)), flip)
            for i, _, label in corpus
        ]
        results.append(
            index_by_key(
                quality_scores(spark, write_table(input_dir, "labels", labels)),
                "doc_id",
            )
        )
    assert results[0] == results[1]


def test_handles_edge_case_rows_and_limits_training_sample(spark, reported):
    corpus = make_labelled_corpus(200)
    edge_case_rows = [
        (500 + i, text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, make_random_text(7, 200_000), "spam " * 200_000]
        )
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*[row[:2] for row in corpus] * 2, *edge_case_rows, (None, "x")]
        ),
        "score",
    )
    labels = [
        *[(i, label) for i, _, label in corpus],
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    model = fit_quality_rules(
        docs, frame(spark, labels, "doc_id bigint, quality int"), max_rows=120
    )
    rows = records(score_quality(docs, model))
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert (
        reported("quality_rules")["examples"] == 120
        and len(rows) == 400 + len(edge_case_rows) + 1
    )
    assert all(
        0 <= row["score"] == scores[row["doc_id"]] <= 1 for row in rows
    ) and preserves_conflicting_columns(rows)
    assert scores[500] == scores[501] == scores[502] and scores[8] < 0.3 < scores[9]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, score):
    docs = documents(spark, ["a b", None])
    model = fit_quality_rules(docs, frame(spark, labels, "doc_id bigint, quality int"))
    rows = records(score_quality(docs, model))
    assert [row["score"] for row in rows] == pytest.approx([score] * 2) and tuple(
        rows[0]["statistics"]
    ) == STATISTICS


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, "labels", [(1, 1, 0)])
    assert quality_scores(spark, write_table(tmp_path, "documents", [])).isEmpty()


def test_saved_model_reproduces_scores_without_labels(spark, tmp_path, out):
    corpus = make_labelled_corpus(40)
    write_table(tmp_path, "documents", [row[:2] for row in corpus])
    input_dir = write_table(
        tmp_path, "labels", [(i, label, 0) for i, _, label in corpus]
    )
    original = index_by_key(quality_scores(spark, input_dir, model_dir=out), "doc_id")
    model = RuleEnsemble.load(Warehouse(spark, out), "quality_rules")
    rescored = records(
        score_quality(documents(spark, [row[:2] for row in corpus]), model)
    )
    assert model.weights and [row["score"] for row in rescored] == [
        original[row["doc_id"]]["score"] for row in rescored
    ]


def test_explanations_list_matching_rules_and_reproduce_score(spark, out):
    is_short = Condition(0, False, 2.5)
    is_long = Condition(0, True, 3.5)
    is_single_line = Condition(2, False, 1.5)
    model = RuleEnsemble(
        STATISTICS,
        0.25,
        {(is_single_line,): 0.5, (is_short,): -2.0, (is_long, is_single_line): 1.0},
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "a b c d", "a\nb c"]), "reasons"
    )
    rows = index_by_key(explain_quality(docs, model), "doc_id")
    expected_rules = [
        ["words <= 2.5", "lines <= 1.5"],
        ["words > 3.5 and lines <= 1.5", "lines <= 1.5"],
        [],
    ]
    assert [
        [reason["rule"] for reason in rows[i]["reasons"]] for i in range(3)
    ] == expected_rules
    for row in rows.values():
        log_odds = model.intercept + sum(reason["weight"] for reason in row["reasons"])
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-log_odds)))
    RuleEnsemble(STATISTICS, 0.0, {}).save(Warehouse(spark, out), "no_rules")
    no_rules_df = explain_quality(
        docs, RuleEnsemble.load(Warehouse(spark, out), "no_rules")
    )
    assert [row["reasons"] for row in records(no_rules_df)] == [[]] * 3
