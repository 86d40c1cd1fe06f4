import math
from collections import Counter

import numpy as np
import pytest

from gleanery.plans.models import jobs
from gleanery.sources.warehouse import Warehouse
from tests.sounds import clip, tone, load_valid_clips
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    index_by_key,
    records,
    copy_shuffled_tables,
    read_table_rows,
    write_table,
)


def accuracy_over_majority_baseline(labels, predictions):
    return np.mean(np.array(labels) == predictions) - Counter(labels).most_common(1)[0][
        1
    ] / len(labels)


def test_tone_classifier_is_accurate_on_held_out_clips(
    spark, data_dir, tmp_path, reported
):
    scored_df = jobs.train_tone_classifier(spark, data_dir)
    rows = index_by_key(scored_df, "clip_id")
    assert rows.keys() == {
        key
        for key, row in load_valid_clips(data_dir).items()
        if row["tone"] in set("ABCDEFG")
    }
    for row in rows.values():
        assert (
            sum(row["probabilities"]) == pytest.approx(1)
            and min(row["probabilities"]) >= 0
        )
        assert row["predicted"] == "ABCDEFG"[np.argmax(row["probabilities"])]
    labels, predictions = zip(
        *[
            (row["tone"], row["predicted"])
            for row in rows.values()
            if row["split"] != "train"
        ]
    )
    assert accuracy_over_majority_baseline(labels, predictions) > 0.4
    assert reported("tone_classifier")["accuracy"] == pytest.approx(
        np.mean(np.array(labels) == predictions)
    )
    assert_dataframes_equal(
        jobs.train_tone_classifier(
            spark, copy_shuffled_tables(spark, data_dir, tmp_path, "audio_clips")
        ),
        scored_df,
    )


def test_chord_classifier_is_accurate_on_held_out_clips(spark, large_dir, out):
    rows = records(jobs.train_chord_classifier(spark, large_dir, out))
    train_labels = sorted({row["chord"] for row in rows if row["split"] == "train"})
    assert Warehouse(spark, out).note("chord_classifier")["labels"] == train_labels
    for row in rows:
        assert len(set(row["top_chords"]) & set(train_labels)) == 5
        assert (
            row["top_percent"] == sorted(row["top_percent"], reverse=True)
            and sum(row["top_percent"]) <= 100
        )
    holdout_rows = [row for row in rows if row["split"] != "train"]
    assert (
        accuracy_over_majority_baseline(
            [r["chord"] for r in holdout_rows],
            [r["top_chords"][0] for r in holdout_rows],
        )
        > 0.5
    )


def test_transcribes_songs_with_saved_model(spark, tmp_path, out):
    note_clips = [
        clip(1, tone(220, 2000), tone="A"),
        clip(2, tone(330, 1500), tone="E"),
        clip(3, None, tone="B"),
    ]
    scored_df = jobs.train_tone_classifier(
        spark, write_table(tmp_path / "notes", "audio_clips", note_clips), out
    )
    assert [
        p > 0.99 for p in index_by_key(scored_df, "clip_id")[2]["probabilities"]
    ] == [label == "E" for label in "ABCDEFG"]
    assert_rows(Warehouse(spark, out).read("unusable_clips").select("clip_id"), [(3,)])

    melody = np.concatenate(
        [tone(220, 8000, 4000), tone(330, 4000, 4000), tone(220, 1000, 4000)]
    )
    songs_dir = write_table(
        tmp_path / "songs",
        "audio_clips",
        [clip(9, melody, "songs", 4000), clip(10, [0.0], "songs")],
    )
    transcription_df = jobs.transcribe_songs(spark, songs_dir, out)
    expected = [
        (9, 0, "A", True),
        (9, 1, "A", False),
        (9, 2, "E", True),
        (9, 3, "A", True),
        (10, 0, "A", True),
    ]
    assert_rows(
        transcription_df.select("clip_id", "sec", "tone", "is_change"), expected
    )
    assert all(50 <= row["percent"] <= 100 for row in records(transcription_df))
    second_rank_df = jobs.transcribe_songs(spark, songs_dir, out, rank=2).filter(
        "clip_id = 9"
    )
    assert_rows(second_rank_df.select("sec", "tone"), enumerate("EEAE"))


def test_batch_scoring_scores_valid_vectors_and_returns_nulls_for_invalid(
    spark, small_dir, tmp_path
):
    vectors = [row["embedding"] for row in read_table_rows(small_dir, "embeddings")]
    vectors += [None, [], [1.0, None], [math.inf], [0.0, 0.0], [1e30]]
    rows = [
        (vector_id, vector, vector_id % 3 or None)
        for vector_id, vector in enumerate(vectors)
    ]
    folder = write_table(tmp_path, "embeddings", rows)
    expected = []
    for vector_id, vector, label in rows:
        scores = None, None, None
        if vector and None not in vector and np.isfinite(vector).all():
            logits = [
                sum(x * math.sin(i * c) for i, x in enumerate(vector, 1))
                for c in range(1, 11)
            ]
            ranked_classes = sorted(range(10), key=lambda c: -logits[c])
            scores = *ranked_classes[:2], 1 / sum(
                math.exp(logit - max(logits)) for logit in logits
            )
        expected.append((vector_id, label, *scores))
    assert_rows(jobs.batch_score_vectors(spark, folder, batch_size=7), expected)
    custom_model_df = jobs.batch_score_vectors(
        spark, folder, lambda: lambda batch: [[0.0, 1.0]] * len(batch)
    )
    assert_rows(
        custom_model_df.select("predicted", "runner_up").distinct(),
        [(1, 0), (None, None)],
    )


def test_classification_head_predictions_match_best_epoch_metrics(
    spark, data_dir, out, reported
):
    rows = records(jobs.train_classification_head(spark, data_dir, out))
    eligible_clips = [
        c
        for c in load_valid_clips(data_dir).values()
        if len(c["y"]) > 200 and c["tone"] in list("ABCDEFG")
    ]
    assert sorted(row["clip_id"] for row in rows) == sorted(
        c["clip_id"] for c in eligible_clips
    )
    train, validation, test = (
        [r for r in rows if r["split"] == name]
        for name in ("train", "validation", "test")
    )

    def accuracy(split_rows):
        return np.mean([row["predicted"] == row["tone"] for row in split_rows])

    best_epoch, losses, accuracies = (
        rows[0][name] for name in ("best_epoch", "train_loss", "validation_accuracy")
    )
    assert (
        len(losses) == 6
        and losses[-1] < losses[0]
        and best_epoch == 1 + np.argmax(accuracies)
    )
    true_class_probs = [
        row["probabilities"]["ABCDEFG".index(row["tone"])] for row in train
    ]
    assert -np.log(true_class_probs).mean() == pytest.approx(losses[best_epoch - 1])
    assert accuracy(validation) == accuracies[best_epoch - 1]
    assert accuracy(validation + test) > 0.7 and reported("tone_head")[
        "test_accuracy"
    ] == pytest.approx(accuracy(test))


@pytest.mark.parametrize("count", [0, 2])
def test_classification_head_uses_last_epoch_without_validation_rows(
    spark, tmp_path, count
):
    folder = write_table(
        tmp_path,
        "audio_clips",
        [clip(i, tone(440, 900), tone="A") for i in range(count)],
    )
    scored_df = jobs.train_classification_head(spark, folder, epochs=2)
    assert_rows(
        scored_df.select("split", "best_epoch", "validation_accuracy"),
        [("train", 2, [None, None])] * count,
    )


def test_chord_head_is_accurate_on_held_out_clips(spark, large_dir, reported):
    rows = index_by_key(jobs.train_chord_head(spark, large_dir), "clip_id").values()
    for row in rows:
        assert len(set(row["top_chords"])) == 5 and row["top_percent"] == sorted(
            row["top_percent"], reverse=True
        )
        assert [*row["top_chords"], row["chord"]].index(row["chord"]) + 1 == min(
            row["own_rank"], 6
        )
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (
        accuracy_over_majority_baseline(
            [r["chord"] for r in test_rows], [r["top_chords"][0] for r in test_rows]
        )
        > 0.5
    )
    ranks = np.array([row["own_rank"] for row in test_rows])
    metrics = reported("chord_head")
    assert list(metrics.values()) == pytest.approx(
        [(ranks == 1).mean(), (ranks <= 5).mean()]
    )


def test_chord_head_returns_no_rows_without_labelled_clips(spark, tmp_path):
    write_table(tmp_path, "chord_catalog", [])
    folder = write_table(
        tmp_path, "audio_clips", [clip(1, tone(440, 900)), clip(2, None)]
    )
    assert jobs.train_chord_head(spark, folder, epochs=1).isEmpty()
