"""Batch inference on feature vectors with a user-supplied model."""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.vectors import all_finite, log_softmax, top_k_indices
from gleanery.operators.hooks import Model, batch_predict


def score_vectors(
    df: DataFrame, vector_col: str, load_model: Callable[[], Model], batch_size: int
) -> DataFrame:
    """Replace ``vector_col`` with the ``predicted`` class, its ``probability`` and the ``runner_up`` class.

    The model maps a list of vectors to their logits. Null, empty or non-finite vectors are not passed
    to the model and produce null outputs.
    """
    valid_vector = F.when(all_finite(vector_col), F.col(vector_col))
    return (
        batch_predict(
            df, valid_vector, load_model, "logits", "array<double>", batch_size
        )
        .withColumn("best", top_k_indices("logits", 2))
        .selectExpr("*", "get(best, 0) AS predicted", "get(best, 1) AS runner_up")
        .withColumn("probability", F.exp(log_softmax("logits", "predicted")))
        .drop(vector_col, "logits", "best")
    )


def load_sine_model(classes: int = 10) -> Model:
    """Return a fixed linear model for vectors of any length, for testing inference without a weights file."""

    @functools.lru_cache(maxsize=16)
    def get_weights(length: int) -> np.ndarray:
        return np.sin(np.outer(np.arange(1, classes + 1), np.arange(1, length + 1)))

    return lambda vectors: [
        (get_weights(len(vector)) * vector).sum(axis=1) for vector in vectors
    ]
