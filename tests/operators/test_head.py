import math
from dataclasses import replace

import numpy as np
import pytest

from gleanery.operators.head import ClassificationHead, HeadTrainingConfig, train_head
from gleanery.sources.warehouse import Warehouse
from tests.support import frame, index_by_key

LABELS = ["alike", "unlike"]
SETTINGS = HeadTrainingConfig(
    hidden_units=8, epochs=3, learning_rate=0.05, shard_rows=600
)
INVALID_VECTORS = [None, [], [1.0, None, 0.0], [math.nan, 0.0, 0.0], [1.0, 2.0]]


def reference_probabilities(head, vectors):
    hidden_weights, output_weights = np.split(head.weights, [4 * SETTINGS.hidden_units])
    inputs = np.column_stack(
        [(vectors - head.mean) / head.deviation, np.ones(len(vectors))]
    )
    activations = np.column_stack(
        [np.tanh(inputs @ hidden_weights.reshape(4, -1)), np.ones(len(vectors))]
    )
    exp_logits = np.exp(activations @ output_weights.reshape(-1, len(LABELS)))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.fixture(scope="module")
def signs(spark):
    """Build an XOR dataset that is not linearly separable.

    The label indicates whether the first two features have the same sign. The third feature is constant.
    """
    vectors = np.random.default_rng(0).normal(0, [1000, 0.01, 0], (3000, 3))
    classes = (vectors[:, 0] * vectors[:, 1] < 0).astype(int)
    splits = np.repeat(["train", "validation", "test"], [2400, 300, 300])
    rows = [
        (i, vectors[i].tolist(), LABELS[classes[i]], str(splits[i]))
        for i in range(3000)
    ]
    rows += [
        (-1 - i, vector, "alike", "train") for i, vector in enumerate(INVALID_VECTORS)
    ]
    rows += [(-9, [1e9, 1e9, 1e9], None, "train")]
    return (
        vectors,
        classes,
        splits,
        frame(
            spark, rows, "id bigint, vector array<double>, label string, split string"
        ),
    )


@pytest.fixture(scope="module")
def trained(spark, signs, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("head")))
    return warehouse, train_head(signs[-1], LABELS, warehouse, "head", SETTINGS)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    head = ClassificationHead(
        LABELS, np.zeros(3), np.ones(3), rng.normal(size=4 * 8 + 9 * 2), []
    )
    vectors = rng.normal(size=(5, 3))
    classes = np.array([0, 1, 1, 0, 1])

    def loss(weights):
        return -np.log(
            reference_probabilities(replace(head, weights=weights), vectors)[
                range(5), classes
            ]
        ).mean()

    numerical_grad = [
        (loss(head.weights + step) - loss(head.weights - step)) / 2e-6
        for step in 1e-6 * np.eye(50)
    ]
    assert head.gradient(vectors, classes) == pytest.approx(numerical_grad, abs=1e-7)


def test_checkpoint_metrics_match_numpy_reference(signs, trained):
    (vectors, classes, splits, _), (warehouse, best_head) = signs, trained
    assert best_head.mean == pytest.approx(vectors[:2400].mean(axis=0))
    assert best_head.deviation == pytest.approx([*vectors[:2400, :2].std(axis=0), 1])
    for epoch, metrics in enumerate(best_head.history, 1):
        head = ClassificationHead.load(warehouse, f"head/epoch_{epoch}")
        target_probs = reference_probabilities(head, vectors)[range(3000), classes]
        assert (head.weights == best_head.weights).all() == (
            epoch == best_head.best_epoch
        )
        for split in ("train", "validation"):
            assert metrics[f"{split}_loss"] == pytest.approx(
                -np.log(target_probs[splits == split]).mean(), rel=1e-9
            )
            assert (
                metrics[f"{split}_accuracy"]
                == (target_probs[splits == split] > 0.5).mean()
            )


def test_shard_averaging_learns_nonlinear_decision_boundary(signs, trained):
    rows = index_by_key(
        ClassificationHead.load(trained[0], "head/best").score(signs[-1]), "id"
    )
    assert (
        np.mean(
            [
                row["predicted"] == row["label"]
                for row in rows.values()
                if row["split"] == "test"
            ]
        )
        > 0.93
    )
    assert [rows[i]["probabilities"] for i in range(3000)] == pytest.approx(
        reference_probabilities(trained[1], signs[0])
    )
    assert all(
        rows[-1 - i]["probabilities"] is rows[-1 - i]["predicted"] is None
        for i in range(len(INVALID_VECTORS))
    )


def test_resumed_training_on_repartitioned_data_produces_same_weights(
    spark, signs, trained, out
):
    examples_df = signs[-1].repartition(3)
    warehouse = Warehouse(spark, out)
    train_head(examples_df, LABELS, warehouse, "head", replace(SETTINGS, epochs=1))
    resumed_head = train_head(
        examples_df, LABELS, warehouse, "head", SETTINGS, resume_from=1
    )
    assert (
        resumed_head.history == trained[1].history
        and (resumed_head.weights == trained[1].weights).all()
    )


def test_best_epoch_breaks_ties_by_earliest_epoch():
    history = [{"validation_accuracy": accuracy} for accuracy in (0.5, 0.9, 0.9, 0.8)]
    assert ClassificationHead(LABELS, *[np.empty(0)] * 3, history).best_epoch == 2


def test_gradient_with_dropout_matches_finite_differences():
    rng = np.random.default_rng(2)
    head = ClassificationHead(LABELS, np.zeros(3), np.ones(3), rng.normal(size=50), [])
    vectors = rng.normal(size=(4, 3))
    classes = np.array([0, 1, 1, 0])
    mask = 2.0 * (rng.random((4, 8)) < 0.5)

    def loss(weights):
        hidden = weights[:32].reshape(4, 8)
        output = weights[32:].reshape(9, 2)
        exp_logits = np.exp(
            (np.tanh(vectors @ hidden[:3] + hidden[3]) * mask) @ output[:8] + output[8]
        )
        return -np.log(exp_logits[range(4), classes] / exp_logits.sum(axis=1)).mean()

    numerical_grad = [
        (loss(head.weights + step) - loss(head.weights - step)) / 2e-6
        for step in 1e-6 * np.eye(50)
    ]
    assert head.gradient(vectors, classes, mask) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_dropout_applies_to_training_but_not_evaluation(spark, signs, trained, out):
    vectors, classes, _, examples_df = signs
    head = train_head(
        examples_df,
        LABELS,
        Warehouse(spark, out),
        "head",
        replace(SETTINGS, epochs=1, dropout=0.2),
    )
    target_probs = reference_probabilities(head, vectors[:2400])[
        range(2400), classes[:2400]
    ]
    assert head.history[0]["train_loss"] == pytest.approx(
        -np.log(target_probs).mean(), rel=1e-9
    )
    assert head.history[0] != trained[1].history[0]


def test_resume_rejects_mismatched_labels(signs, trained):
    with pytest.raises(ValueError, match="other labels"):
        train_head(
            signs[-1], [*LABELS, "new"], trained[0], "head", SETTINGS, resume_from=1
        )
