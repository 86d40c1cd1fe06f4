"""Classifier evaluation metrics, computed from rows with ``actual``, ``predicted`` and ``loss`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.sources.tables import create_lookup_table

_METRICS = ("precision", "recall", "f1", "log_loss")


def compute_confusion_matrix(
    predictions: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Return each confusion matrix cell's count (``rows``), and its actual label's ``share`` and ``error_rate``."""
    label_pairs = create_lookup_table(
        predictions.sparkSession,
        product(labels, labels),
        "actual string, predicted string",
    )
    actual_window = "OVER (PARTITION BY actual)"
    error_count = f"sum(if(actual = predicted, 0, rows)) {actual_window}"
    return (
        predictions.selectExpr("actual", "predicted", "1 AS rows")
        .unionByName(label_pairs.selectExpr("*", "0 AS rows"))
        .groupBy("actual", "predicted")
        .agg(F.expr("sum(rows) AS rows"))
        .selectExpr(
            "*",
            f"try_divide(rows, sum(rows) {actual_window}) AS share",
            f"try_divide({error_count}, sum(rows) {actual_window}) AS error_rate",
        )
    )


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Return precision, recall, F1 and log loss per label, plus their ``macro`` and support-``weighted`` averages."""
    unpivot_expr = (
        "stack(2, actual, 1, int(actual = predicted), loss, predicted, 0, 0, NULL)"
    )
    label_metrics = (
        predictions.selectExpr(f"{unpivot_expr} AS (label, is_actual, is_hit, loss)")
        .groupBy("label")
        .agg(
            F.expr("sum(is_actual) AS support"),
            F.expr(
                "coalesce(try_divide(sum(is_hit), sum(1 - is_actual)), 0) AS precision"
            ),
            F.expr("coalesce(try_divide(sum(is_hit), sum(is_actual)), 0) AS recall"),
            F.expr("2 * sum(is_hit) / count(*) AS f1"),
            F.expr("avg(loss) AS log_loss"),
        )
    )
    # Replicate each label into both averages, so one aggregation yields the per-label, macro and weighted rows.
    weighted_metrics = label_metrics.selectExpr(
        "stack(3, label, 1L, 'macro', 1L, 'weighted', support) AS (label, weight)",
        "support",
        *_METRICS,
    )
    avg_exprs = [
        f"try_divide(sum(weight * {m}), sum(if({m} IS NULL, 0, weight))) AS {m}"
        for m in _METRICS
    ]
    report = weighted_metrics.groupBy("label").agg(
        F.expr("sum(support) AS support"), *map(F.expr, avg_exprs)
    )
    return report.withColumn(
        "accuracy",
        label_metrics.selectExpr("sum(recall * support) / sum(support)").scalar(),
    )
