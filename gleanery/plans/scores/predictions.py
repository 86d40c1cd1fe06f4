"""Convert logits to predicted tones. All transforms are row-wise and support batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.vectors import all_finite, arg_max, log_softmax, top_k_indices

TONES = ["A", "B", "C", "D", "E", "F", "G"]
SEGMENT_KEYS = ["recording_id", "sec"]


def _tone_at(index: Column | str) -> Column:
    return F.get(F.split(F.lit(",".join(TONES)), ","), index)


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows that have exactly one finite logit per tone."""
    return scores_df.filter(
        F.expr(f"size(logits) = {len(TONES)}") & all_finite("logits")
    )


def argmax_tone(logits_col: str) -> Column:
    """Return the tone with the highest logit, breaking ties by lowest index."""
    return _tone_at(arg_max(logits_col))


def with_prediction(scores_df: DataFrame) -> DataFrame:
    """Keep rows with valid scores and add the ``predicted`` tone."""
    return filter_valid_scores(scores_df).withColumn("predicted", argmax_tone("logits"))


def with_loss(scores_df: DataFrame) -> DataFrame:
    """Return valid labeled rows with their ``actual`` tone, ``predicted`` tone and cross-entropy ``loss``."""
    labeled_df = scores_df.filter(
        f"tone IN ({', '.join(map(repr, TONES))})"
    ).withColumnRenamed("tone", "actual")
    return with_prediction(labeled_df).withColumn(
        "loss",
        0 - log_softmax("logits", f"find_in_set(actual, '{','.join(TONES)}') - 1"),
    )


def get_top_k_tones(scores_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` tones for each valid row, with their ``rank`` and probability as a percentage."""
    ranked_df = filter_valid_scores(scores_df).select(
        *SEGMENT_KEYS,
        "logits",
        F.posexplode(top_k_indices("logits", k)).alias("place", "index"),
    )
    return ranked_df.select(
        *SEGMENT_KEYS,
        F.expr("place + 1 AS rank"),
        _tone_at("index").alias("predicted"),
        (100 * F.exp(log_softmax("logits", "index"))).alias("percent"),
    )
