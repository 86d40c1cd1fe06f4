"""Entry points for classifier training and scoring."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.draws import DEFAULT_SEED
from gleanery.functions.vectors import top_k_indices
from gleanery.operators.head import ClassificationHead, HeadTrainingConfig, train_head
from gleanery.operators.hooks import Model
from gleanery.operators.sampling import hold_out
from gleanery.plans.audio import clips, spectra
from gleanery.plans.audio.harmony import compute_pitch_profiles
from gleanery.plans.labels.jobs import TONE_CAP
from gleanery.plans.labels.matching import get_unambiguous_labels
from gleanery.plans.models import vectors
from gleanery.plans.models.classifier import (
    MAX_CLASSES,
    SoundClassifier,
    collect_class_names,
    compute_holdout_metrics,
    with_top_k_labels,
)
from gleanery.plans.scores.predictions import TONES
from gleanery.session import run_concurrently, materialize
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse, log_metrics

# Hundreds of small classes need a wider hidden layer than seven tones do, plus dropout to limit overfitting.
CHORD_HEAD_CONFIG = HeadTrainingConfig(hidden_units=128, dropout=0.1)


def _train_and_score(
    warehouse: Warehouse,
    profiles: DataFrame,
    label_col: str,
    seed: int,
    train_cap: int | None = None,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train and save ``<label_col>_classifier``, log its holdout metrics, and score all ``profiles``."""
    model_name = f"{label_col}_classifier"
    examples = materialize(
        hold_out(materialize(profiles), label_col, "clip_id", seed, train_cap)
    )
    classifier = SoundClassifier.train(
        examples.filter("is_trained_on"), label_col, max_classes
    )
    scored = classifier.score(examples)
    metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: compute_holdout_metrics(scored, label_col),
        lambda: classifier.save(warehouse, model_name),
    )
    log_metrics(model_name, **metrics)
    return scored


def _load_chord_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = get_unambiguous_labels(
        read_table(spark, data_dir, "audio_clips"),
        read_table(spark, data_dir, "chord_catalog"),
    )
    chord_clips = clips.usable(
        read_table(spark, data_dir, "audio_clips", spread=True), "chords"
    )
    # Join the labels to the much smaller profiles to avoid shuffling raw audio samples.
    return compute_pitch_profiles(chord_clips, ["clip_id"]).join(labels, "clip_id")


def train_tone_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_cap: int = TONE_CAP,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a root tone classifier, and score every labelled clip.

    ``probabilities`` is ordered A to G; a tone with no training clips has probability 0.
    """
    warehouse = Warehouse(spark, output_dir)
    labelled = read_table(spark, data_dir, "audio_clips", spread=True).filter(
        F.col("tone").isin(TONES)
    )
    profiles = compute_pitch_profiles(clips.usable(labelled), ["clip_id", "tone"])
    scored, _ = run_concurrently(
        spark,
        lambda: _train_and_score(warehouse, profiles, "tone", seed, train_cap),
        lambda: warehouse.write("unusable_clips", clips.unusable(labelled)),
    )
    probability_exprs = [
        f"coalesce(get(probabilities, int(array_position(labels, '{t}') - 1)), 0)"
        for t in TONES
    ]
    return scored.selectExpr(
        "clip_id",
        "tone",
        "split",
        "predicted",
        f"array({', '.join(probability_exprs)}) AS probabilities",
    )


def train_chord_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    max_classes: int = MAX_CLASSES,
) -> DataFrame:
    """Train and save a chord classifier, and return the top ``k`` predictions for each labelled clip.

    The model is sent to every task, so the job fails if there are more than ``max_classes`` chords.
    """
    profiles = _load_chord_profiles(spark, data_dir)
    scored = _train_and_score(
        Warehouse(spark, output_dir), profiles, "chord", seed, max_classes=max_classes
    )
    ranked = with_top_k_labels(scored, k, "top_chords", "top_percent")
    return ranked.select("clip_id", "chord", "split", "top_chords", "top_percent")


def train_classification_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume_from: int | None = None,
    **settings: float,
) -> DataFrame:
    """Train a small network to predict the root tone from a clip's mean MFCCs, and score every labelled clip.

    Each epoch is checkpointed under ``tone_head``, and the best one on validation is used for scoring. To resume from
    a checkpoint, pass its epoch as ``resume_from``. ``settings`` are ``HeadTrainingConfig`` fields, such as ``epochs``.
    """
    warehouse = Warehouse(spark, output_dir)
    config = HeadTrainingConfig(**settings)
    labelled = read_table(spark, data_dir, "audio_clips", spread=True).filter(
        F.col("tone").isin(TONES)
    )
    pooled = spectra.compute_pooled_features(
        spectra.filter_min_length(clips.usable(labelled)), ["clip_id", "tone"]
    )
    features = materialize(
        pooled.selectExpr("clip_id AS id", "mean_mfcc AS vector", "tone AS label")
    )
    examples = materialize(hold_out(features, "label", "id", config.seed))
    train_head(examples, TONES, warehouse, "tone_head", config, resume_from)
    head = ClassificationHead.load(warehouse, "tone_head/best")
    scored = head.score(examples)
    test_metrics = scored.filter("split = 'test'").selectExpr(
        "avg(int(predicted = label)) AS test_accuracy"
    )
    log_metrics(
        "tone_head", best_epoch=head.best_epoch, **test_metrics.first().asDict()
    )
    learning_curves = [
        F.lit([epoch[metric] for epoch in head.history])
        .cast("array<double>")
        .alias(metric)
        for metric in ("train_loss", "validation_accuracy")
    ]
    predictions = scored.selectExpr(
        "id AS clip_id", "label AS tone", "split", "predicted", "probabilities"
    )
    return predictions.select(
        "*", F.lit(head.best_epoch).alias("best_epoch"), *learning_curves
    )


def train_chord_head(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 5,
    max_classes: int = 10_000,
    resume_from: int | None = None,
    **settings: float,
) -> DataFrame:
    """Train a small network with dropout on pitch profiles, and return the top ``k`` chords for each labelled clip.

    ``own_rank`` is the 1-based rank of the clip's labelled chord, so a large value suggests a mislabelled or
    difficult clip. Epochs are checkpointed under ``chord_head`` and resumed as in ``train_classification_head``.
    The weights are sent to every task, so the job fails if there are more than ``max_classes`` chords.
    """
    warehouse = Warehouse(spark, output_dir)
    config = replace(CHORD_HEAD_CONFIG, **settings)
    profiles = _load_chord_profiles(spark, data_dir).selectExpr(
        "clip_id AS id", "profile AS vector", "chord AS label"
    )
    examples = materialize(hold_out(materialize(profiles), "label", "id", config.seed))
    chords = collect_class_names(
        examples.filter("split = 'train'"), "label", max_classes
    )
    head = train_head(examples, chords, warehouse, "chord_head", config, resume_from)
    scored = head.score(examples).withColumn(
        "labels", F.lit(head.labels).cast("array<string>")
    )
    label_index = F.expr("int(array_position(labels, label) - 1)")
    label_rank = F.array_position(
        top_k_indices("probabilities", len(head.labels)), label_index
    )
    ranked = with_top_k_labels(scored, k, "top_chords", "top_percent").withColumn(
        "own_rank", label_rank.cast("int")
    )
    predictions = ranked.selectExpr(
        "id AS clip_id",
        "label AS chord",
        "split",
        "top_chords",
        "top_percent",
        "own_rank",
    )
    predictions = warehouse.replace(
        "chord_head_scores",
        predictions.withColumn("best_epoch", F.lit(head.best_epoch)),
    )
    metric_exprs = (
        "avg(int(own_rank = 1)) AS test_accuracy",
        f"avg(int(own_rank <= {k:d})) AS test_top_k_accuracy",
    )
    log_metrics(
        "chord_head",
        **predictions.filter("split = 'test'")
        .selectExpr(*metric_exprs)
        .first()
        .asDict(),
    )
    return predictions


def transcribe_songs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Score each one-second segment of every song with the saved tone classifier, and flag tone changes.

    The classifier is trained first if none exists in ``output_dir``. ``rank`` selects which prediction to use:
    ``rank=2`` takes the second most likely tone of each segment, and so on.
    """
    warehouse = Warehouse(spark, output_dir)
    if not warehouse.exists("tone_classifier"):
        train_tone_classifier(spark, data_dir, warehouse.root, seed=seed)
    songs = clips.to_mono(
        clips.usable(read_table(spark, data_dir, "audio_clips"), "songs")
    )
    profiles = compute_pitch_profiles(
        clips.split_into_seconds(songs), ["clip_id", "sec", "file_name"]
    )
    scored = SoundClassifier.load(warehouse, "tone_classifier").score(profiles)
    tones = scored.withColumn(
        "choice", F.get(top_k_indices("probabilities", rank), rank - 1)
    ).selectExpr(
        "clip_id",
        "sec",
        "file_name",
        "labels[choice] AS tone",
        "100 * probabilities[choice] AS percent",
    )
    # Each song comes from a single input row, so its segments fit in one window partition.
    previous_tone = "lag(tone) OVER (PARTITION BY clip_id ORDER BY sec)"
    return tones.selectExpr(
        "*", f"sec = 0 OR tone IS DISTINCT FROM {previous_tone} AS is_change"
    )


def batch_score_vectors(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Model] = vectors.load_sine_model,
    batch_size: int = 1024,
) -> DataFrame:
    """Score the embeddings table with a user-supplied model, loaded once per task."""
    embeddings = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    return vectors.score_vectors(embeddings, "embedding", load_model, batch_size)
