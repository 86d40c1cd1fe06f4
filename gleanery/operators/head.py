"""A classification head for labelled vectors: one tanh hidden layer, then one logit per label.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010). The examples are partitioned into shards
once, and each epoch processes the shards in a few waves. Each shard in a wave runs Adam over all its training rows,
starting from the shared weights, and Spark averages the updates. No epoch shuffles the data, and only weights are
collected. Shard assignment is deterministic and sums use integers, so the result does not depend on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.draws import DEFAULT_SEED, random_int_below
from gleanery.functions.vectors import all_finite, arg_max
from gleanery.operators.array_sums import sum_arrays
from gleanery.session import materialize
from gleanery.sources.tables import create_lookup_table
from gleanery.sources.warehouse import Warehouse, log_metrics

_SPLITS = ("train", "validation")
_METRICS_SCHEMA = "train_loss: double, train_accuracy: double, validation_loss: double, validation_accuracy: double"
_CHECKPOINT_SCHEMA = f"""
    labels array<string>, mean array<double>, deviation array<double>, weights array<double>,
    history array<struct<{_METRICS_SCHEMA}>>"""
# Floats are summed in fixed point, as integer multiples of this unit.
_FIXED_POINT_UNIT = 2.0**-44


@dataclass(frozen=True)
class HeadTrainingConfig:
    """Hyperparameters for training a classification head.

    Epoch ``n`` uses a rate of ``learning_rate / sqrt(n)``. A task holds one shard of about ``shard_rows`` at a time.
    More ``waves`` per epoch let shards build on each other's updates, at the cost of one Spark job per wave.
    During training, each input and hidden unit is dropped with probability ``dropout`` (Srivastava et al., 2014).
    """

    hidden_units: int = 40
    epochs: int = 6
    learning_rate: float = 0.01
    batch_rows: int = 16
    shard_rows: int = 1024
    waves: int = 4
    seed: int = DEFAULT_SEED
    dropout: float = 0.0

    def __post_init__(self) -> None:
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"Dropout is a chance from 0 to below 1, not {self.dropout}."
            )


@dataclass(frozen=True)
class ClassificationHead:
    """Model state, with one ``history`` entry per epoch. Inputs are standardized with ``mean`` and ``deviation``."""

    labels: list[str]
    mean: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    history: list[dict[str, float | None]]

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> ClassificationHead:
        (checkpoint,) = warehouse.read(name).toArrow().to_pylist()
        return cls(
            **checkpoint
            | {
                field: np.array(checkpoint[field])
                for field in ("mean", "deviation", "weights")
            }
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        warehouse.write(
            name,
            create_lookup_table(
                warehouse.spark, [tuple(vars(self).values())], _CHECKPOINT_SCHEMA
            ),
        )

    @property
    def best_epoch(self) -> int:
        """The earliest epoch (1-based) with the highest validation accuracy, or the last without validation data."""
        accuracies = [metrics["validation_accuracy"] for metrics in self.history]
        return len(accuracies) if None in accuracies else 1 + int(np.argmax(accuracies))

    def layers(self) -> tuple[np.ndarray, np.ndarray]:
        """Return both layers as views of ``weights``, each shaped inputs by outputs with the biases as the last row."""
        num_hidden = (len(self.weights) - len(self.labels)) // (
            len(self.mean) + 1 + len(self.labels)
        )
        hidden_layer, output_layer = np.split(
            self.weights, [(len(self.mean) + 1) * num_hidden]
        )
        return hidden_layer.reshape(-1, num_hidden), output_layer.reshape(
            num_hidden + 1, -1
        )

    def forward(
        self, features: np.ndarray, mask: np.ndarray | float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and log probabilities for standardized ``features``.

        The dropout ``mask`` scales the activations that feed the output layer.
        """
        hidden_layer, output_layer = self.layers()
        activations = np.tanh(features @ hidden_layer[:-1] + hidden_layer[-1])
        logits = (activations * mask) @ output_layer[:-1] + output_layer[-1]
        logits -= logits.max(axis=1, keepdims=True)
        return activations, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def gradient(
        self, features: np.ndarray, targets: np.ndarray, mask: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the same layout as ``weights``."""
        activations, log_probs = self.forward(features, mask)
        output_grad = np.exp(log_probs)
        output_grad[np.arange(len(targets)), targets] -= 1
        hidden_grad = (
            output_grad @ self.layers()[1][:-1].T * (1 - activations**2) * mask
        )
        grads = (
            features.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            (activations * mask).T @ output_grad,
            output_grad.sum(axis=0),
        )
        return np.concatenate(grads, axis=None) / len(targets)

    def scale(self, vectors: pa.ListArray) -> np.ndarray:
        """Standardize the non-null vectors into a matrix of z-scores."""
        values = (
            vectors.flatten()
            .to_numpy()
            .reshape(len(vectors) - vectors.null_count, len(self.mean))
        )
        return (values - self.mean) / self.deviation

    def score(self, df: DataFrame) -> DataFrame:
        """Add the label ``probabilities`` and the ``predicted`` label. Ties go to the earlier label.

        Both are null unless ``vector`` is finite and has the length that the head was trained on.
        """

        @F.arrow_udf("array<double>")
        def predict_proba(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null()
            offsets = np.cumulative_sum(
                ~np.asarray(is_null), dtype=np.int32, include_initial=True
            ) * len(self.labels)
            return pa.ListArray.from_arrays(
                offsets,
                np.exp(self.forward(self.scale(vectors))[1]).ravel(),
                mask=is_null,
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
        probabilities = predict_proba.asNondeterministic()(
            F.when(_is_valid_vector(len(self.mean)), F.col("vector"))
        )
        scored_df = df.withColumn("probabilities", probabilities)
        return scored_df.withColumn(
            "predicted", F.get(F.lit(self.labels), arg_max("probabilities"))
        )


def train_head(
    examples_df: DataFrame,
    labels: Sequence[str],
    warehouse: Warehouse,
    name: str,
    settings: HeadTrainingConfig = HeadTrainingConfig(),
    resume_from: int | None = None,
) -> ClassificationHead:
    """Train on ``(id, vector, label, split)`` rows and return the best epoch's model with the full history.

    The ``train`` split fits the scaling and the weights, and the ``validation`` split selects the best epoch. Other
    splits, other labels, and vectors that are not finite or not of the most common length are ignored. Each epoch is
    checkpointed as ``<name>/epoch_<n>``, from which a later call can resume. The best is saved as ``<name>/best``.
    """
    examples_df = examples_df.filter(
        F.col("split").isin(*_SPLITS)
        & F.col("label").isin(*labels)
        & all_finite("vector")
    )
    if resume_from:
        head = ClassificationHead.load(warehouse, f"{name}/epoch_{resume_from}")
        if set(head.labels) != set(labels):
            raise ValueError(
                f"{name} was trained on other labels, so it cannot be resumed with these."
            )
    else:
        head = _initialize_head(
            examples_df.filter("split = 'train'"), list(labels), settings
        )
    examples_df = examples_df.filter(_is_valid_vector(len(head.mean)))
    split_sizes = (
        examples_df.selectExpr(
            *[f"count_if(split = '{split}') AS {split}" for split in _SPLITS]
        )
        .first()
        .asDict()
    )
    num_shards = sum(split_sizes.values()) // settings.shard_rows + 1
    shards_df = materialize(_build_shards(examples_df, head, num_shards, settings.seed))
    for epoch in range(len(head.history) + 1, settings.epochs + 1):
        for wave in range(min(settings.waves, num_shards)):
            wave_df = shards_df.filter(
                f"split = 'train' AND shard % {settings.waves:d} = {wave}"
            ).drop("split")
            head = replace(
                head,
                weights=head.weights
                + _compute_mean_update(
                    wave_df, head, split_sizes["train"], epoch, settings
                ),
            )
        head = replace(
            head,
            history=[*head.history, _compute_metrics(shards_df, head, split_sizes)],
        )
        log_metrics(name, epoch=epoch, **head.history[-1])
        head.save(warehouse, f"{name}/epoch_{epoch}")
    best_head = replace(
        ClassificationHead.load(warehouse, f"{name}/epoch_{head.best_epoch}"),
        history=head.history,
    )
    best_head.save(warehouse, f"{name}/best")
    return best_head


def _is_valid_vector(dimensions: int) -> Column:
    return all_finite("vector") & (F.size("vector") == dimensions)


def _initialize_head(
    train_df: DataFrame, labels: list[str], settings: HeadTrainingConfig
) -> ClassificationHead:
    dimensions = (
        train_df.select(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    feature_stats = (
        train_df.filter(_is_valid_vector(dimensions))
        .select(F.posexplode("vector"))
        .groupBy("pos")
        # Round to single precision to drop the low-order bits, which vary with row order.
        .agg(
            F.expr("double(float(avg(col))) AS mean"),
            F.expr("double(float(stddev_pop(col))) AS deviation"),
        )
        .toArrow()
        .sort_by("pos")
    )
    rng = np.random.default_rng(settings.seed)
    num_hidden = settings.hidden_units
    shapes = (dimensions + 1, num_hidden), (num_hidden + 1, len(labels))
    weights = np.concatenate(
        [rng.normal(0, 1 / math.sqrt(shape[0]), shape) for shape in shapes], axis=None
    )
    stddev = feature_stats["deviation"].to_numpy()
    return ClassificationHead(
        labels,
        feature_stats["mean"].to_numpy(),
        np.where(stddev > 0, stddev, 1),
        weights,
        [],
    )


def _build_shards(
    examples_df: DataFrame, head: ClassificationHead, num_shards: int, seed: int
) -> DataFrame:
    """Return one row per shard and split, with its standardized feature matrix and class indices as bytes."""

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("content", "ascending")])
        features = head.scale(rows["vector"].combine_chunks())
        targets = rows["class"].to_numpy()
        packed = {"scaled": [features.tobytes()], "classes": [targets.tobytes()]}
        return pa.table(
            {"shard": rows["shard"][:1], "split": rows["split"][:1]} | packed
        )

    sharded_df = examples_df.select(
        random_int_below(num_shards, seed, "shard", "id", "vector").alias("shard"),
        "split",
        "id",
        "vector",
        (F.array_position(F.lit(head.labels), F.col("label")) - 1).alias("class"),
        F.xxhash64("vector", "label").alias("content"),
    )
    schema = "shard bigint, split string, scaled binary, classes binary"
    return sharded_df.groupBy("shard", "split").applyInArrow(pack_shard, schema)


def _unpack_shard(
    feature_bytes: pa.BinaryScalar, target_bytes: pa.BinaryScalar
) -> tuple[np.ndarray, np.ndarray]:
    targets = np.frombuffer(target_bytes.as_buffer(), np.int64)
    return np.frombuffer(feature_bytes.as_buffer()).reshape(len(targets), -1), targets


def _compute_mean_update(
    shards_df: DataFrame,
    head: ClassificationHead,
    num_train_rows: int,
    epoch: int,
    settings: HeadTrainingConfig,
) -> np.ndarray:
    """Run one pass of Adam (Kingma and Ba, 2015) per shard and return the mean update, weighted by shard size."""

    def compute_shard_update(
        shard_id: pa.Scalar, *packed: pa.BinaryScalar
    ) -> np.ndarray:
        features, targets = _unpack_shard(*packed)
        rng = np.random.default_rng([settings.seed, epoch, shard_id.as_py()])
        order = rng.permutation(len(targets))
        widths = [len(layer) - 1 for layer in head.layers()]
        local_head = replace(head, weights=head.weights.copy())
        first_moment = 0
        second_moment = 0
        for step, batch in enumerate(
            np.array_split(order, math.ceil(len(order) / settings.batch_rows)), 1
        ):
            input_mask, hidden_mask = (
                _dropout_mask(rng, (len(batch), width), settings.dropout)
                for width in widths
            )
            gradient = local_head.gradient(
                features[batch] * input_mask, targets[batch], hidden_mask
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.999 * second_moment + 0.001 * gradient**2
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            local_head.weights[:] -= (
                settings.learning_rate / math.sqrt(epoch) * direction
            )
        return np.rint(
            np.append(local_head.weights - head.weights, 1)
            * (len(targets) / num_train_rows / _FIXED_POINT_UNIT)
        ).astype(np.int64)

    sums = sum_arrays(
        shards_df, compute_shard_update, np.zeros(len(head.weights) + 1, np.int64)
    )
    return sums[:-1] / max(sums[-1], 1)


def _dropout_mask(
    rng: np.random.Generator, shape: tuple[int, int], rate: float
) -> np.ndarray | float:
    """Return an inverted dropout mask: zero with probability ``rate``, otherwise rescaled so scoring needs no mask."""
    return (rng.random(shape) >= rate) / (1 - rate) if rate else 1.0


def _compute_metrics(
    shards_df: DataFrame, head: ClassificationHead, split_sizes: dict[str, int]
) -> dict[str, float | None]:
    """Return the mean cross-entropy loss and accuracy of each split, or ``None`` for an empty split."""

    def evaluate_shard(split: pa.Scalar, *packed: pa.BinaryScalar) -> np.ndarray:
        (features, targets), sums = _unpack_shard(*packed), np.zeros(
            (len(_SPLITS), 2), np.int64
        )
        log_probs = head.forward(features)[1]
        loss = (
            -log_probs[np.arange(len(targets)), targets].sum()
            / split_sizes[split.as_py()]
        )
        sums[_SPLITS.index(split.as_py())] = (
            round(loss / _FIXED_POINT_UNIT),
            (log_probs.argmax(axis=1) == targets).sum(),
        )
        return sums

    metrics = {}
    totals = sum_arrays(
        shards_df.drop("shard"), evaluate_shard, np.zeros((len(_SPLITS), 2), np.int64)
    )
    for split, (loss, num_correct) in zip(_SPLITS, totals.tolist()):
        metrics[f"{split}_loss"] = (
            loss * _FIXED_POINT_UNIT if split_sizes[split] else None
        )
        metrics[f"{split}_accuracy"] = (
            num_correct / split_sizes[split] if split_sizes[split] else None
        )
    return metrics
