"""Job entry points for stored tone classifier scores. Every job deduplicates its input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.classification import (
    build_classification_report,
    compute_confusion_matrix,
)
from gleanery.operators.runs import run_length_encode
from gleanery.plans.scores import predictions
from gleanery.plans.scores.predictions import SEGMENT_KEYS, TONES
from gleanery.sources.tables import read_table


def _load_labeled_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    labeled_df = predictions.with_loss(read_table(spark, data_dir, "segment_scores"))
    return labeled_df.select(
        *SEGMENT_KEYS, "actual", "predicted", *extra_columns
    ).distinct()


def top_tones(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` tones for each second, with their probabilities as percentages."""
    scores_df = (
        read_table(spark, data_dir, "segment_scores")
        .select(*SEGMENT_KEYS, "logits")
        .distinct()
    )
    return predictions.get_top_k_tones(scores_df, k)


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted tones."""
    return compute_confusion_matrix(
        _load_labeled_predictions(spark, data_dir), TONES
    ).withColumnRenamed("rows", "segments")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and cross-entropy per tone, with macro and weighted averages."""
    return build_classification_report(
        _load_labeled_predictions(spark, data_dir, "loss")
    )


def tone_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each recording's predictions, returning the seconds at which the tone changes."""
    predictions_df = predictions.with_prediction(
        read_table(spark, data_dir, "segment_scores")
    )
    runs_df = run_length_encode(
        predictions_df.select(*SEGMENT_KEYS, "predicted").distinct(),
        ["recording_id"],
        "sec",
        "predicted",
    )
    return runs_df.withColumnRenamed("length", "segments")
