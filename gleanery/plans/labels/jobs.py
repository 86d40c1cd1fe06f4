"""Entry points for curating the labelled recordings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.draws import DEFAULT_SEED
from gleanery.functions.text import extract_group
from gleanery.operators import sampling
from gleanery.operators.relational import join_null_safe
from gleanery.plans.labels import matching
from gleanery.session import run_concurrently, materialize, get_shuffle_partitions
from gleanery.sources.files import read_zipped_csv
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse

SPLIT_PERCENTS = {"train": 70, "validation": 15, "test": 15}
TONE_CAP = 200_000
MANIFEST_SCHEMA = "entry_id bigint, audio_id string, chord string, guitar_string string"
# Target number of entries per output file, and therefore per write task, within a class partition.
_ENTRIES_PER_FILE = 5_000_000


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chord_catalog")


def _read_labelled_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return (
        _read_catalog(spark, data_dir)
        .filter("chord IS NOT NULL")
        .select("entry_id", "chord", *columns)
    )


def label_clips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label audio clips with chords by joining to the catalog on a key parsed from the file name."""
    labels = matching.labelled_clips(
        read_table(spark, data_dir, "audio_clips"), _read_catalog(spark, data_dir)
    )
    return Warehouse(spark, output_dir).replace("clip_labels", labels)


def tag_files_by_rules(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Tag each audio file by matching rule patterns as substrings of its name.

    ``rules_path`` is a Parquet table of any size with ``pattern`` and ``tag`` columns. If omitted, each recording
    key in the catalog is used as a pattern, with its chord as the tag.
    """
    if rules_path:
        rules = spark.read.parquet(rules_path).select("pattern", "tag")
    else:
        rules = _read_catalog(spark, data_dir).selectExpr(
            "clean AS pattern", "chord AS tag"
        )
    return matching.tag_files(read_table(spark, data_dir, "audio_clips"), rules)


def consistent_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the catalog to entries whose chord matches their recording key."""
    entries = matching.filter_consistent_entries(_read_catalog(spark, data_dir))
    return Warehouse(spark, output_dir).replace("consistent_labels", entries)


def recover_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the missing labels of noise-mixed clips from the chord token in their file names."""
    mixed_clips = read_table(spark, data_dir, "audio_clips").filter("folder = 'mixed'")
    return matching.recovered_labels(
        mixed_clips, matching.filter_consistent_entries(_read_catalog(spark, data_dir))
    )


def repeated_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate recordings in the catalog and flag those with conflicting chords."""
    return matching.find_duplicate_entries(_read_catalog(spark, data_dir))


def label_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each recording's chord and root tone as dense class indexes, and save the lookup table."""
    catalog = _read_catalog(spark, data_dir)
    dictionary = Warehouse(spark, output_dir).replace(
        "label_dictionary", matching.build_chord_dictionary(catalog)
    )
    return matching.encode_entries(catalog, dictionary)


def class_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of chord class sizes to measure class imbalance."""
    return sampling.size_profile(_read_labelled_entries(spark, data_dir), "chord")


def balance_classes(
    spark: SparkSession,
    data_dir: str,
    large_from: float = 0.75,
    thinning: float = 1.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Rebalance classes by duplicating random entries of small classes and undersampling large ones.

    A lower ``large_from`` quantile undersamples more classes, and a higher ``thinning`` drops more of their entries.
    """
    return sampling.balance(
        _read_labelled_entries(spark, data_dir),
        "chord",
        "entry_id",
        seed,
        large_from,
        thinning,
    )


def cap_tone_classes(
    spark: SparkSession,
    data_dir: str,
    cap: int = TONE_CAP,
    trial_cap: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Downsample each root tone to exactly ``cap`` entries, with a subset of ``trial_cap`` for trial runs."""
    tones = (
        _read_catalog(spark, data_dir)
        .select("entry_id", matching.root_tone("chord").alias("tone"))
        .dropna()
    )
    capped = sampling.cap_classes(
        tones, "tone", "entry_id", {"kept": cap, "kept_small": trial_cap}, seed
    )
    return capped.withColumnRenamed("class_size", "tone_size")


def stratified_split_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Mapping[str, int] = SPLIT_PERCENTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the recordings, stratified by chord, and write ``splits`` partitioned by split and chord."""
    entries = _read_labelled_entries(spark, data_dir, "audio_id")
    splits = materialize(
        sampling.stratified_split(entries, "chord", "entry_id", percents, seed)
    )
    salted = splits.selectExpr(
        "*", f"pmod(hash(entry_id), class_size div {_ENTRIES_PER_FILE} + 1) AS file"
    )
    salted = salted.repartition(
        get_shuffle_partitions(salted), "split", "chord", "file"
    ).drop("file")
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: warehouse.write("splits", salted, partition_by=["split", "chord"]),
        lambda: warehouse.write(
            "split_counts", splits.groupBy("chord", "split").count()
        ),
    )
    return splits


def leak_free_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out 20% of each class, exclude those recordings from training, and oversample small classes."""
    entries = _read_labelled_entries(spark, data_dir, "clean")
    splits = materialize(
        sampling.leak_free_split(entries, "chord", "entry_id", "clean", seed)
    )
    training_set = sampling.replicate(splits.filter("split = 'train'"), "copies")
    warehouse = Warehouse(spark, output_dir)
    run_concurrently(
        spark,
        lambda: warehouse.write("training_set", training_set),
        lambda: warehouse.write(
            "validation_set", splits.filter("split = 'validation'")
        ),
    )
    return splits


def merge_manifest_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    known_bad: DataFrame | None = None,
) -> DataFrame:
    """Merge the CSV manifests in numbered ZIP archives into one table, and count the rows per shard.

    ``shard`` is the last number in the archive's name. ``known_bad`` lists ``audio_id`` values to exclude.
    """
    manifest = read_zipped_csv(spark, archive_dir, MANIFEST_SCHEMA)
    manifest = manifest.withColumn(
        "shard", extract_group("archive", r"([0-9]+)[^0-9]*\z").try_cast("int")
    )
    if known_bad is not None:
        # CSV does not distinguish empty strings from nulls, so normalise empty IDs to null.
        excluded_ids = known_bad.selectExpr(
            "nullif(audio_id, '') AS audio_id"
        ).distinct()
        manifest = join_null_safe(manifest, excluded_ids, ["audio_id"], "left_anti")
    warehouse = Warehouse(spark, output_dir)
    merged = warehouse.replace("manifest", manifest.drop("archive", "archive_path"))
    warehouse.write("manifest_shard_rows", merged.groupBy("shard").count())
    return merged
