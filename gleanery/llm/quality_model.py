"""Score document quality with a small ensemble of weighted rules over text statistics, trained on labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.frames import bounded_sample
from gleanery.llm.rule_ensemble import RuleEnsemble
from gleanery.llm.text_statistics import STATISTICS, text_statistics
from gleanery.session import broadcast_if_small
from gleanery.sources.warehouse import log_metrics


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit a rule ensemble to ``(doc_id, quality)`` labels, using a seeded sample of at most ``max_rows`` labelled documents.

    Only the sample's statistics are collected to the driver, not its texts. Null ids and labels other than 0 and 1
    are ignored, and conflicting labels resolve to 0 (low quality). Rows with the same id are deduplicated by taking
    the minimum statistics struct. The model has no rules unless both classes are present, and with no labels every
    score is 0.5.
    """
    valid_labels_df = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    sample_df = bounded_sample(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_rows,
        seed,
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(sample_df, max_rows), "doc_id")
        .select("doc_id", "quality", text_statistics(F.col("text")).alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.array([examples[name].to_numpy() for name in STATISTICS]).T
    model = RuleEnsemble.fit(features, examples["quality"].to_numpy(), STATISTICS, seed)
    log_metrics(
        "quality_rules",
        examples=len(examples),
        intercept=model.intercept,
        rules=model.describe(),
    )
    return model


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``statistics`` computed over each full text and a ``score`` from 0 to 1, without a shuffle.

    The score depends only on the text, so duplicates get the same score. Null, empty and blank texts are scored as
    having no words. Empty input returns no rows.
    """
    features_df = docs.withColumn("statistics", text_statistics(F.col("text")))
    return features_df.withColumn("score", model.probability(F.col("statistics")))


def explain_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Run ``score_quality`` and add a ``reasons`` column listing the matching rules and their weights.

    The list is empty, never null, if no rule matches or the model has no rules.
    """
    return score_quality(docs, model).withColumn(
        "reasons", model.reasons(F.col("statistics"))
    )
