import zipfile
from collections import Counter
from pathlib import Path

import pytest

from gleanery.plans.labels import jobs, sql
from gleanery.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_dataframes_equal,
    frame,
    records,
    copy_shuffled_tables,
    write_table,
)

JOB_SQL_PAIRS = [
    (jobs.label_clips, sql.CLIP_LABELS),
    (jobs.consistent_labels, sql.CONSISTENT_LABELS),
    (jobs.recover_labels, sql.RECOVERED_LABELS),
    (jobs.repeated_recordings, sql.REPEATED_RECORDINGS),
    (jobs.label_dictionary, sql.CODED_ENTRIES),
    (jobs.class_size_profile, sql.CLASS_SIZE_PROFILE),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("labels")
    entries = [
        ("Am", "DADGBE", "musicguitarAmslow1mp3", "Amslow1DADGBE"),
        ("Am", "DADGBE", "musicguitarAmslow1mp3", "Amslow1DADGBE"),
        ("A", "EADGBE", "musicguitarAmslow1mp3", "Amslow1"),
        ("C#7#5", "EADGBE", "musicguitarCsaug7fast2mp3", "Csaug7fast2"),
        ("Am\\C", "EADGBE", "musicguitarCsaug7fast2mp3", "Csaug7fast2"),
        ("F7[b9]", "EADGBE", "musicguitarXstrum3mp3", "Xstrum3"),
        ("g", "EADGBE", "musicpianoGslow4mp3", "Gslow4"),
        ("G", None, "musicguitarmp3", "Gslow4"),
        (None, "EADGBE", "musicguitarGslow4mp3", None),
    ]
    write_table(
        folder,
        "chord_catalog",
        [(entry_id, *entry) for entry_id, entry in enumerate(entries)],
    )
    file_names = [
        "t_DADGBE_guitarAmslow1DADGBE.mp3",
        "t_EADGBE_guitarCsaug7fast2.mp3",
        "guitar.wav",
        "piano.mp3",
    ]
    file_names += ["t_EADGBE_musicguitarXstrum3.mp3", "t_EADGBE_guitarGslow4.mp3"]
    clips = [
        (clip_folder, file_name)
        for clip_folder in ("chords", "mixed")
        for file_name in file_names
    ]
    return write_table(
        folder, "audio_clips", [(clip_id, *clip) for clip_id, clip in enumerate(clips)]
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "statement"), JOB_SQL_PAIRS, ids=[job.__name__ for job, _ in JOB_SQL_PAIRS]
)
def test_job_matches_its_sql(spark, request, tables, job, statement):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, folder), folder, statement)


@pytest.mark.parametrize(
    "job",
    [
        jobs.balance_classes,
        jobs.cap_tone_classes,
        jobs.stratified_split_folders,
        jobs.leak_free_training_set,
    ],
)
def test_sampling_jobs_do_not_depend_on_the_input_order(
    spark, small_dir, tmp_path, job
):
    assert_dataframes_equal(
        job(spark, small_dir),
        job(spark, copy_shuffled_tables(spark, small_dir, tmp_path, "chord_catalog")),
    )


def test_cap_tone_classes_limits_class_sizes(spark, data_dir):
    rows = records(jobs.cap_tone_classes(spark, data_dir))
    sizes = Counter(row["tone"] for row in rows)
    assert all(row["kept"] and row["tone_size"] == sizes[row["tone"]] for row in rows)
    assert Counter(row["tone"] for row in rows if row["kept_small"]) == {
        t: min(n, 100) for t, n in sizes.items()
    }


def test_partitioned_splits_round_trip_with_labels(spark, odd_dir, out):
    splits_df = jobs.stratified_split_folders(spark, odd_dir, out)
    warehouse = Warehouse(spark, out)
    assert_dataframes_equal(warehouse.read("splits"), splits_df)
    partition_dirs = list(Path(warehouse.folders("splits")[0]).glob("split=*/chord=*"))
    assert len(partition_dirs) == warehouse.read("split_counts").count() == 8


def test_training_set_replicates_entries_by_copy_count(spark, small_dir, out):
    splits_df = jobs.leak_free_training_set(spark, small_dir, out)
    warehouse = Warehouse(spark, out)
    expected = (
        splits_df.filter("split = 'train'").select("entry_id", "copies").collect()
    )
    assert_rows(warehouse.read("training_set").groupBy("entry_id").count(), expected)
    assert_dataframes_equal(
        warehouse.read("validation_set"), splits_df.filter("split = 'validation'")
    )


def test_manifest_merge_excludes_known_bad_files(spark, tmp_path, out):
    manifests = {
        2: ",chord,audio_id,entry_id\n0,Am,good,1\n1,C,bad,2\n",
        10: "entry_id,audio_id\n3,other\n",
    }
    for shard, content in manifests.items():
        with zipfile.ZipFile(tmp_path / f"v3_manifest_{shard}.zip", "w") as archive:
            archive.writestr("part.csv", content)
    known_bad_df = frame(spark, [("bad",), ("bad",)], "audio_id string")
    merged_df = jobs.merge_manifest_archives(spark, str(tmp_path), out, known_bad_df)
    assert_rows(merged_df, [(1, "good", "Am", None, 2), (3, "other", None, None, 10)])
    assert_rows(Warehouse(spark, out).read("manifest_shard_rows"), [(2, 1), (10, 1)])


def test_files_are_tagged_by_catalog_or_custom_rules(spark, large_dir, tmp_path):
    assert_matches_sql(
        jobs.tag_files_by_rules(spark, large_dir), large_dir, sql.TAGGED_FILES
    )
    rules = [
        ("DED", "ledger"),
        ("DED", "ledger"),
        ("ED", "ledger"),
        ("éED", "ledger"),
        ("DED", "bank"),
        ("", "any"),
    ]
    write_table(
        tmp_path,
        "rules",
        [*rules, ("D", None), (None, "x")],
        "pattern string, tag string",
    )
    folder = write_table(
        tmp_path,
        "audio_clips",
        [(1, "f", "éEDEDED.pdf"), (2, "f", "ded"), (3, "f", "")],
    )
    expected = [
        (1, "éEDEDED.pdf", "ledger", 3, "DED"),
        (1, "éEDEDED.pdf", "bank", 1, "DED"),
    ]
    tagged_df = jobs.tag_files_by_rules(spark, folder, f"{folder}/rules.parquet")
    assert_rows(
        tagged_df, [*expected, (2, "ded", None, 0, None), (3, "", None, 0, None)]
    )
