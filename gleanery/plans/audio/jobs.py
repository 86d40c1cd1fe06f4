"""Job entry points for the decoded audio clip corpus."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.draws import DEFAULT_SEED, random_int_below
from gleanery.functions.text import base_name
from gleanery.operators import sampling
from gleanery.operators.hooks import map_records
from gleanery.plans.audio import clips, corpus, effects, harmony, images, spectra
from gleanery.plans.audio.clips import (
    SIGNAL_FILE_OPTIONS,
    VARIANT_FILE_OPTIONS,
    decode_wav,
    unusable,
    usable,
)
from gleanery.plans.audio.effects import NoiseBank
from gleanery.plans.labels import matching
from gleanery.session import (
    run_concurrently,
    materialize,
    use_small_arrow_batches,
    materialize_parquet,
)
from gleanery.sources.batches import filter_unprocessed, iter_unprocessed_batches
from gleanery.sources.files import (
    read_zipped_csv,
    scan_archives,
    scan_files,
    with_zip_member_content,
)
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse

MIX_GAINS = [0.05, 0.1, 0.2, 0.5, 1.0]


def _read_clips(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_table(spark, data_dir, "audio_clips", spread)


def _read_spectral_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    return spectra.filter_min_length(usable(_read_clips(spark, data_dir)))


def decode_media_files(
    spark: SparkSession,
    media_dir: str,
    output_dir: str | None = None,
    *,
    decoder: Callable[[bytes], Sequence[float]],
    extension: str = "mp3",
    zipped: bool = False,
) -> DataFrame:
    """Decode every media file under a directory with ``decoder`` and return per-file metadata.

    Samples are written to ``decoded_files``. Decoder exceptions are recorded in ``decode_errors`` and
    do not fail the job. ``image_name`` is the file name to use for the spectrogram image.
    If ``zipped`` is set, the files are read from ZIP archives under the directory.
    """
    warehouse = Warehouse(spark, output_dir)
    files_df = (scan_archives if zipped else scan_files)(spark, media_dir, extension)
    results_df = map_records(
        files_df,
        "content",
        lambda data: [{"samples": decoder(data)}],
        "samples array<float>",
    )
    results_df = warehouse.replace(
        "decoded_files", results_df, options=SIGNAL_FILE_OPTIONS
    )
    warehouse.write(
        "decode_errors", results_df.filter("error IS NOT NULL").select("path", "error")
    )
    return results_df.selectExpr(
        "stem",
        "stem || '.png' AS image_name",
        "bytes",
        "error IS NULL AS decoded",
        "array_size(samples) AS sample_count",
        "double(array_max(transform(samples, x -> if(abs(x) < float('inf'), abs(x), NULL)))) AS peak",
    )


def restore_sound_archives(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore a labelled corpus from ZIP archives of WAV files and CSV manifests into ``restored_clips``.

    Each manifest line (a ``file_path`` within its archive and a ``tone``) produces one row. Its ``status`` is
    ``decoded``, ``missing``, or ``broken`` if the file exists but cannot be decoded.
    """
    manifest_df = with_zip_member_content(
        materialize_parquet(
            read_zipped_csv(spark, archive_dir, "file_path string, tone string")
        ),
        "file_path",
    )
    schema = "sample_rate int, samples array<float>"
    decoded_df = map_records(
        manifest_df, "content", lambda content: [decode_wav(content)], schema
    )
    status = F.expr(
        "CASE WHEN bytes IS NULL THEN 'missing' WHEN error IS NULL THEN 'decoded' ELSE 'broken' END"
    )
    restored_df = decoded_df.withColumns(
        {"archive": base_name("archive_path"), "status": status}
    ).select("file_path", "archive", "tone", "status", "sample_rate", "samples")
    with use_small_arrow_batches(spark):
        return Warehouse(spark, output_dir).replace(
            "restored_clips", restored_df, options=SIGNAL_FILE_OPTIONS
        )


def resample_clips(
    spark: SparkSession, data_dir: str, target_rate: int = 16_000
) -> DataFrame:
    """Downmix each clip to mono and upsample or downsample it to ``target_rate``, preserving pitch and duration."""
    return clips.resample_mono(usable(_read_clips(spark, data_dir)), target_rate)


def split_clip_notes(
    spark: SparkSession, data_dir: str, top_db: float = 30
) -> DataFrame:
    """Trim silence from the chord clips and split them at note onsets into one row per note."""
    return effects.single_notes(usable(_read_clips(spark, data_dir), "chords"), top_db)


def prepare_clips(
    spark: SparkSession, data_dir: str, top_db: float = 20, from_second: float = 0
) -> DataFrame:
    """Prepare clips for modelling: downmix to mono, trim leading and trailing silence, and extract exactly one second.

    ``from_second`` is the start offset within the trimmed audio.
    """
    return clips.extract_trimmed_second(
        clips.to_mono(usable(_read_clips(spark, data_dir))), top_db, from_second
    )


def segment_clips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each clip into one-second segments for scoring."""
    segments_df = clips.split_into_seconds(
        clips.to_mono(usable(_read_clips(spark, data_dir, spread=False)))
    )
    return segments_df.select("clip_id", "sec", "filled", "samples")


def augment_clips(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Apply one random augmentation (gain, noise or echo) to each chord clip and record which was used."""
    return effects.transformed(usable(_read_clips(spark, data_dir), "chords"), seed)


def extend_clips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend chord clips by splitting them into notes, optionally reversing the note order, and repeating.

    Writes the variants to ``extended_clips`` and returns their metadata.
    """
    variants_df = effects.extended(usable(_read_clips(spark, data_dir), "chords"))
    stored_df = Warehouse(spark, output_dir).replace(
        "extended_clips", variants_df, options=SIGNAL_FILE_OPTIONS
    )
    return stored_df.select("clip_id", "reversed", "factor", "length", "moment")


def mix_noise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    repeats: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mix each chord clip with random background noise clips, each at five gain levels.

    Writes the mixes to ``noise_mixes`` and returns their metadata.
    """
    noise_bank = NoiseBank(
        _read_clips(spark, data_dir, spread=False), ["world_sounds"], seed
    )
    mixes_df = noise_bank.mixes(
        usable(_read_clips(spark, data_dir), "chords"),
        "world_sounds",
        repeats,
        F.lit(MIX_GAINS),
    )
    stored_df = Warehouse(spark, output_dir).replace(
        "noise_mixes", mixes_df, options=VARIANT_FILE_OPTIONS
    )
    return stored_df.withColumn("gain", F.expr("cast(gain as decimal(3,2))")).select(
        "clip_id", "repeat", "gain", "noise_id", "noise_name", "offset", "length", "rms"
    )


def add_white_noise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 3,
    stop_after: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one white-noise variant of every chord clip to the corpus and return the full manifest.

    Each batch appends one shard, containing both manifest rows and samples, to ``white_noise_mixes``.
    After a crash, or after ``stop_after`` batches, a rerun with the same ``output_dir`` processes only
    the remaining clips and produces the same rows as an uninterrupted run.
    """
    warehouse = Warehouse(spark, output_dir)
    noise_bank = NoiseBank(
        _read_clips(spark, data_dir, spread=False), ["white_noise"], seed
    )
    gain = F.slice(
        F.lit(MIX_GAINS),
        random_int_below(len(MIX_GAINS), seed, "gain", "clip_id").cast("int") + 1,
        1,
    )
    source_df = _read_clips(spark, data_dir).filter("folder IN ('chords', 'mixed')")
    pending_batches = iter_unprocessed_batches(
        warehouse, "white_noise_mixes", source_df, "clip_id", batches
    )
    for batch_df in islice(pending_batches, stop_after):
        mixes_df = noise_bank.mixes(usable(batch_df), "white_noise", 1, gain)
        warehouse.append("white_noise_mixes", mixes_df, options=SIGNAL_FILE_OPTIONS)
    manifest_df = warehouse.replace(
        "white_noise_manifest", warehouse.read("white_noise_mixes").drop("pcm")
    )
    return manifest_df.select("clip_id", "noise_id", "gain", "offset", "length", "rms")


def resume_white_noise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs: int = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add the white-noise variants incrementally over several runs and return the full manifest.

    Each ``add_white_noise`` run processes one batch of clips, and the next resumes using only the
    stored shards, as it would if a scheduler limited the job to short execution windows.
    """
    warehouse_root = Warehouse(spark, output_dir).root
    for remaining_runs in range(runs, 1, -1):
        add_white_noise(
            spark,
            data_dir,
            warehouse_root,
            batches=remaining_runs,
            stop_after=1,
            seed=seed,
        )
    return add_white_noise(spark, data_dir, warehouse_root, batches=1, seed=seed)


def build_augmented_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    render_shards: Iterable[int] | None = None,
    clips_per_shard: int = corpus.CLIPS_PER_SHARD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label, balance and extend the chord clips, pair them with noise, and return the variant manifest.

    Retained variants are written to ``corpus_manifest``, partitioned by stage, and class sizes before and
    after balancing to ``corpus_class_sizes``. Audio for ``render_shards`` (all shards by default) is
    appended to ``corpus_audio``. Shards completed by an earlier run are skipped, so use a new
    ``output_dir`` when the input or seed changes.
    """
    warehouse = Warehouse(spark, output_dir)
    clips_df = _read_clips(spark, data_dir, spread=False)
    labels_df = matching.get_unambiguous_labels(
        clips_df, read_table(spark, data_dir, "chord_catalog")
    )
    lengths_df = usable(clips_df, "chords").selectExpr(
        "clip_id", "size(samples) AS length"
    )
    labelled_df, noise_bank, _ = run_concurrently(
        spark,
        lambda: materialize(lengths_df.join(labels_df, "clip_id")),
        lambda: NoiseBank(clips_df, list(corpus.NOISE_STAGES), seed),
        lambda: warehouse.write("unusable_clips", unusable(clips_df)),
    )
    balanced_df = materialize(sampling.balance(labelled_df, "chord", "clip_id", seed))
    variants_df = corpus.manifest(
        balanced_df,
        noise_bank,
        max(1, math.ceil(labelled_df.count() / clips_per_shard)),
    )
    class_sizes_df = balanced_df.select("chord", "size_before", "size_after").distinct()
    manifest_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(
            "corpus_manifest", variants_df.filter("kept"), partition_by=["stage"]
        ),
        lambda: warehouse.write("corpus_class_sizes", class_sizes_df),
    )
    requested_df = (
        manifest_df
        if render_shards is None
        else manifest_df.filter(F.col("shard").isin(list(render_shards)))
    )
    audio_df = corpus.render(
        materialize_parquet(warehouse.missing("corpus_audio", requested_df, ["shard"])),
        clips_df,
        noise_bank,
    )
    warehouse.append("corpus_audio", audio_df, options=VARIANT_FILE_OPTIONS)
    return variants_df.select(
        "clip_id", "stage", "variant", "chord", "gain", "noise_id", "kept", "file_path"
    )


def mel_spectrograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the mel spectrograms of new clips to ``mel_frames`` and record invalid clips in ``unusable_clips``."""
    warehouse = Warehouse(spark, output_dir)
    pending_df = filter_unprocessed(
        warehouse, "mel_frames", _read_spectral_clips(spark, data_dir), "clip_id"
    )
    frames_df, _ = run_concurrently(
        spark,
        lambda: warehouse.append(
            "mel_frames", spectra.mel_frames(pending_df), options=SIGNAL_FILE_OPTIONS
        ),
        lambda: warehouse.write(
            "unusable_clips", unusable(_read_clips(spark, data_dir, spread=False))
        ),
    )
    return frames_df


def spectrogram_images(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each new clip's spectrogram as a PNG and return metadata and pixel moments for all images.

    Files are written under ``spectrogram_files``, and their paths are stored in the ``spectrogram_images`` table.
    """
    warehouse = Warehouse(spark, output_dir)
    pending_df = filter_unprocessed(
        warehouse,
        "spectrogram_images",
        _read_spectral_clips(spark, data_dir),
        "clip_id",
    )
    images_df = images.write_images(pending_df, f"{warehouse.uri}/spectrogram_files")
    return images.with_pixel_moments(
        warehouse.append("spectrogram_images", images_df).drop("path")
    )


def harmonic_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    stop_after: int | None = None,
) -> DataFrame:
    """Append chroma, spectral contrast and tonal centroid matrices of new clips to ``harmonic_features``.

    Each batch is written as it completes, so an interruption loses at most one batch.
    """
    warehouse = Warehouse(spark, output_dir)
    pending_batches = iter_unprocessed_batches(
        warehouse, "harmonic_features", _read_clips(spark, data_dir), "clip_id", batches
    )
    for batch_df in islice(pending_batches, stop_after):
        features_df = harmony.compute_harmonic_features(usable(batch_df))
        warehouse.append("harmonic_features", features_df, options=SIGNAL_FILE_OPTIONS)
    return warehouse.read("harmonic_features")


def pooled_clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each clip's frames into fixed-length feature vectors: mel band statistics and mean MFCCs."""
    return spectra.compute_pooled_features(_read_spectral_clips(spark, data_dir))


def cepstral_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-frame MFCCs for sequence models."""
    return spectra.compute_frame_mfcc(_read_spectral_clips(spark, data_dir))


def band_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store each mel band's corpus-wide mean and standard deviation, for normalisation."""
    moments_df = spectra.compute_band_moments(_read_spectral_clips(spark, data_dir))
    return Warehouse(spark, output_dir).replace("band_moments", moments_df)


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise spectrograms by z-score, using ``band_moments`` (computed if missing), and by per-clip min-max."""
    clips_df = _read_spectral_clips(spark, data_dir)
    moments_df = Warehouse(spark, output_dir).stage(
        "band_moments", lambda: spectra.compute_band_moments(clips_df)
    )
    return spectra.standardize_frames(clips_df, moments_df)


def mask_features(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment spectrograms with random frequency masking, time masking and flips."""
    return spectra.mask_spectrograms(_read_spectral_clips(spark, data_dir), seed)


def dominant_region(spark: SparkSession, data_dir: str, percent: int = 76) -> DataFrame:
    """Find the bounding box of the largest loud region in each clip's spectrogram."""
    return spectra.find_dominant_regions(_read_spectral_clips(spark, data_dir), percent)


def loud_regions(
    spark: SparkSession, data_dir: str, percent: int = 76, tile: int = spectra.BANDS
) -> DataFrame:
    """Return the bounding box of every loud region in each clip's spectrogram, flagging the largest."""
    return spectra.find_loud_regions(
        spectra.explode_spectrogram_cells(_read_spectral_clips(spark, data_dir)),
        percent,
        tile,
    )
