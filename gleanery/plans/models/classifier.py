"""A classifier that predicts tones or chords from pitch profiles.

The model is multinomial naive Bayes: each class is a distribution over semitones. Training takes one aggregation
regardless of the number of clips and classes, and works even for classes with a single clip.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.vectors import arg_max, top_k_indices
from gleanery.sources.warehouse import Warehouse

# Each clip counts as this many observed notes, which controls how confident the probabilities are.
NOTES_PER_CLIP = 15
SMOOTHING = 0.01
# Limits the model size: it has one weight per class and semitone and is sent to every task.
MAX_CLASSES = 100_000
# Floating-point sums in training vary slightly with row order. Rounding keeps the output reproducible.
PROBABILITY_DECIMALS = 10


@dataclass(frozen=True)
class SoundClassifier:
    """A fitted model and its class labels. If trained on empty input, it has neither and predicts null."""

    labels: list[str]
    model: NaiveBayesModel | None

    @classmethod
    def train(
        cls, profiles: DataFrame, label_col: str, max_classes: int = MAX_CLASSES
    ) -> SoundClassifier:
        """Fit on all ``profiles``. To bound the model size, raise if there are more than ``max_classes`` labels."""
        labels = collect_class_names(profiles, label_col, max_classes)
        if not labels:
            return cls(labels, None)
        indexer = StringIndexerModel.from_labels(labels, label_col, "label_index")
        estimator = NaiveBayes(labelCol="label_index", smoothing=SMOOTHING)
        return cls(labels, estimator.fit(indexer.transform(_with_features(profiles))))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> SoundClassifier:
        labels = warehouse.note(name)["labels"]
        return cls(
            labels,
            NaiveBayesModel.load(warehouse.folders(name)[-1]) if labels else None,
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        write_model = self.model.save if self.model else lambda path: None
        warehouse.publish(name, write_model, note={"labels": self.labels})

    def score(self, profiles: DataFrame) -> DataFrame:
        """Replace the ``profile`` column with the class ``labels``, ``probabilities`` and ``predicted`` label."""
        scored = profiles
        probabilities = F.expr("cast(array() as array<double>)")
        if self.model:
            scored = self.model.transform(_with_features(profiles))
            probabilities = vector_to_array("probability")
        scale = 10.0**PROBABILITY_DECIMALS
        return scored.select(
            *profiles.drop("profile").columns,
            F.from_json(F.lit(json.dumps(self.labels)), "array<string>").alias(
                "labels"
            ),
            F.transform(probabilities, lambda p: F.rint(p * scale) / scale).alias(
                "probabilities"
            ),
        ).withColumn("predicted", F.get("labels", arg_max("probabilities")))


def collect_class_names(df: DataFrame, label_col: str, max_classes: int) -> list[str]:
    """Return the sorted distinct labels. Raise ``ValueError`` if there are more than ``max_classes``."""
    labels = sorted(
        row[0] for row in df.select(label_col).distinct().take(max_classes + 1)
    )
    if len(labels) > max_classes:
        raise ValueError(
            f"{label_col} has over {max_classes} classes; raise max_classes if that is intended"
        )
    return labels


def with_top_k_labels(
    scored: DataFrame, k: int, labels_col: str, percents_col: str
) -> DataFrame:
    """Add each scored row's top ``k`` labels and their probabilities as percentages."""
    # Truncate instead of rounding so the percentages never sum to more than 100.
    percent_expr = "floor(probabilities[index] * 1e8) / 1e6"
    return (
        scored.withColumn("likeliest", top_k_indices("probabilities", k))
        .withColumns(
            {
                labels_col: F.expr("transform(likeliest, index -> labels[index])"),
                percents_col: F.expr(f"transform(likeliest, index -> {percent_expr})"),
            }
        )
        .drop("likeliest")
    )


def compute_holdout_metrics(scored: DataFrame, label_col: str) -> dict[str, object]:
    """Compute accuracy and log loss on the scored rows outside the train split."""
    true_label_prob = (
        f"get(probabilities, int(array_position(labels, {label_col}) - 1))"
    )
    metrics = scored.filter("split != 'train'").selectExpr(
        "count(*) AS held_out",
        f"avg(int(predicted = {label_col})) AS accuracy",
        f"avg(-ln(greatest({true_label_prob}, 1e-{PROBABILITY_DECIMALS}))) AS log_loss",
    )
    return metrics.first().asDict()


def _with_features(profiles: DataFrame) -> DataFrame:
    counts = F.expr(f"transform(profile, share -> share * {NOTES_PER_CLIP})")
    return profiles.withColumn("features", array_to_vector(counts))
