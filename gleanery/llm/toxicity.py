"""Document toxicity scoring with a classifier trained on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.arrays import slices_by_size
from gleanery.llm.convnet import ConvNet, hash_words
from gleanery.llm.frames import (
    SLICE_SIZE,
    bounded_sample,
    map_slices,
    left_join_results,
)
from gleanery.session import broadcast_if_small, materialize_parquet
from gleanery.sources.tables import create_lookup_table

# Fallback threshold, used when the labels do not include both classes.
DEFAULT_THRESHOLD = 0.5
# Number of equal-width bins in the score histogram.
THRESHOLD_STEPS = 100
NUM_FOLDS = 3
# Target number of training steps, clamped so that the epoch count stays within these bounds.
STEPS, LEAST_EPOCHS, MOST_EPOCHS = 3000, 2, 30


def assess_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 64 << 20,
    shrinkage: float = 10,
    seed: int = 0,
) -> DataFrame:
    """Train on ``(doc_id, toxic)`` labels and return ``doc_id, lang, score, threshold, flagged`` per row of ``docs``.

    The classifier is fitted on a seeded sample of at most ``max_rows`` labelled documents and ``max_bytes`` of
    untruncated text. A document is ``flagged`` if its score is at least its language's ``threshold``. Thresholds are
    fitted on all labelled documents (see ``fit_language_thresholds``), each scored by a model not trained on its text.

    The ``score`` ranges from 0 to 1 and depends only on the full text; null and empty texts score the same as a text
    with no known words. Labels other than 0 and 1 are ignored, and a document with conflicting labels counts as toxic.
    Without labels, no document is flagged.
    """
    valid_labels = (
        labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sample = broadcast_if_small(
        bounded_sample(valid_labels, "doc_id", max_rows, seed), max_rows
    )
    model, oof_scores = fit_classifier(
        docs.select("doc_id", "text").join(sample, "doc_id"), max_rows, max_bytes, seed
    )
    scored = score_texts(docs, model)
    scores = materialize_parquet(
        scored.select(
            "doc_id", "lang", "score", F.xxhash64("text", F.lit(seed)).alias("draw")
        )
    )
    labelled_scores = scores.join(valid_labels, "doc_id").join(
        broadcast_if_small(oof_scores, max_rows), "draw", "left"
    )
    thresholds, pooled_threshold = fit_language_thresholds(
        labelled_scores.withColumn("score", F.coalesce("out_of_fold", "score")),
        shrinkage,
    )
    return (
        left_join_results(
            scores.drop("draw"),
            broadcast_if_small(thresholds, thresholds.count()),
            {"lang": F.col("lang")},
        )
        .withColumn("threshold", F.coalesce("threshold", F.lit(pooled_threshold)))
        .withColumn("flagged", F.expr("score >= threshold"))
    )


def fit_classifier(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> tuple[ConvNet, DataFrame]:
    """Train on ``(text, toxic)`` rows, deduplicated by text and sampled in seeded order up to the row or byte limit.

    Returns the model and a DataFrame with each training text's hash (``draw``) and its ``out_of_fold`` score.
    """
    deduplicated = examples.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    hashed = materialize_parquet(
        deduplicated.withColumns(
            {"draw": F.xxhash64("text", F.lit(seed)), "size": F.octet_length("text")}
        )
    )
    hashed = hashed.filter(F.col("size") <= max_bytes)
    candidates = hashed.select("draw", "size").orderBy("draw").limit(max_rows).toArrow()
    sample_size = int(
        np.searchsorted(np.cumsum(candidates["size"].to_numpy()), max_bytes, "right")
    )
    is_sampled = (
        F.col("draw") <= candidates["draw"][sample_size - 1].as_py()
        if sample_size
        else F.lit(False)
    )
    sample, texts = hashed.filter(is_sampled).toArrow().sort_by("draw"), []
    for row_slice in slices_by_size(sample["size"].to_numpy(), SLICE_SIZE):
        texts += hash_words(sample["text"][row_slice].combine_chunks())
    labels = sample["toxic"].to_numpy().astype(np.int64)
    folds = np.arange(len(texts)) % NUM_FOLDS

    def train(indices: Sequence[int]) -> ConvNet:
        steps = min(max(STEPS, LEAST_EPOCHS * len(indices)), MOST_EPOCHS * len(indices))
        return ConvNet.fit([texts[i] for i in indices], labels[indices], steps, seed)

    oof_scores = []
    for fold in range(NUM_FOLDS):
        model = train(np.flatnonzero(folds != fold))
        oof_scores += zip(
            sample["draw"].to_pylist()[fold::NUM_FOLDS],
            map(model.probability, texts[fold::NUM_FOLDS]),
        )
    return train(range(len(texts))), create_lookup_table(
        hashed.sparkSession, oof_scores, "draw bigint, out_of_fold double"
    )


def score_texts(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Add a ``score`` column. The model (a fixed 17 MB) is broadcast, and no shuffle is needed."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(ConvNet(**broadcast_params.value).probability, hash_words(texts)),
            pa.float64(),
        )

    return docs.withColumn("score", map_slices(F.col("text"), score_batch, "double"))


def fit_language_thresholds(
    labelled: DataFrame, shrinkage: float
) -> tuple[DataFrame, float]:
    """Fit on ``(lang, score, toxic)`` rows and return a materialized ``(lang, threshold)`` and the pooled threshold.

    Each language's best threshold is shrunk towards the threshold pooled over all languages. The language is
    weighted by its minority class count and the pooled threshold by ``shrinkage``, so languages with more labels
    can deviate further. A null ``lang`` is treated as a separate language. Rows are pre-aggregated into score bins,
    so common languages do not cause skew.
    """
    score_bin = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    counts = materialize_parquet(
        labelled.groupBy("lang", score_bin).agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("size")
        )
    )
    pooled_counts = (
        counts.groupBy(F.lit("all").alias("lang"), "step")
        .sum("toxic", "size")
        .toDF(*counts.columns)
    )
    pooled_threshold = next(
        (row["best"] for row in _best_f1_thresholds(pooled_counts).collect()),
        DEFAULT_THRESHOLD,
    )
    shrunk_threshold = (
        F.col("evidence") * F.col("best") + shrinkage * pooled_threshold
    ) / (F.col("evidence") + shrinkage)
    return (
        materialize_parquet(
            _best_f1_thresholds(counts).select(
                "lang", shrunk_threshold.alias("threshold")
            )
        ),
        pooled_threshold,
    )


def _best_f1_thresholds(counts: DataFrame) -> DataFrame:
    """Return the threshold that maximizes F1, as ``best``, for each language with both classes.

    Candidates are the midpoints of the gaps between non-empty score bins. Ties go to the higher threshold.
    """
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    gap_start = F.coalesce(F.lead("step").over(desc_window) + 1, F.lit(0))
    toxic_count = F.sum("toxic").over(lang_window)
    total_count = F.sum("size").over(lang_window)
    candidates = counts.select(
        "lang",
        ((gap_start + F.col("step")) / (2 * THRESHOLD_STEPS)).alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("size").over(desc_window) + toxic_count)
        ).alias("f1"),
        F.least(toxic_count, total_count - toxic_count).alias("evidence"),
    )
    best_threshold = F.expr("max_by(threshold, struct(f1, threshold)) AS best")
    return (
        candidates.filter("evidence > 0")
        .groupBy("lang", "evidence")
        .agg(best_threshold)
    )
