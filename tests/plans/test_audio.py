"""Test the audio jobs against naive reference implementations."""

import math
import struct
import wave
import zipfile
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest

from gleanery.plans.audio import jobs
from gleanery.plans.audio.clips import unpack_pcm
from gleanery.plans.labels.sql import CLIP_LABELS
from gleanery.sources.warehouse import Warehouse
from tests.sounds import clip, make_edge_case_clips, tone, load_valid_clips
from tests.support import (
    assert_rows,
    assert_dataframes_equal,
    index_by_key,
    records,
    copy_shuffled_tables,
    write_table,
)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("audio"), "audio_clips", make_edge_case_clips()
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def pad_or_truncate(values, length):
    return [*values[:length], *[0.0] * (length - len(values))]


def reference_spectrograms(folder):
    """Yield each clip's ID with its per-frame mel power, decibels and spectral centroids."""
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(400) / 400)
    dft_matrix = np.exp(
        -2j * np.pi * (np.outer(np.arange(400), np.arange(201)) % 400) / 400
    )
    for clip_id, row in load_valid_clips(folder).items():
        y, rate = row["y"], row["sample_rate"]
        if len(y) > 200:
            positions = abs(
                np.arange(0, len(y) + 1, 200)[:, None] + np.arange(-200, 200)
            )
            magnitudes = abs(
                (y[np.minimum(positions, 2 * len(y) - 2 - positions)] * window)
                @ dft_matrix
            )
            freqs = np.arange(201) * rate / 400
            mel_edges = 700 * ((1 + rate / 1400) ** (np.arange(130) / 129) - 1)
            filters = np.array(
                [
                    np.interp(freqs, mel_edges[band : band + 3], [0, 1, 0])
                    for band in range(128)
                ]
            )
            power = magnitudes**2 @ filters.T
            decibels = np.maximum(
                10 * np.log10(np.maximum(power, 1e-10) / max(power.max(), 1e-10)), -80
            )
            yield clip_id, power, decibels, [
                m @ freqs / m.sum() if m.any() else None for m in magnitudes
            ]


def test_prepare_clips_matches_reference(spark, folder):
    expected = []
    for clip_id, row in load_valid_clips(folder).items():
        y, rate = row["mono"], row["sample_rate"]
        energy = [
            (y[max(64 * k - 256, 0) : 64 * k + 256] ** 2).sum()
            for k in range(len(y) // 64 + 1)
        ]
        loud_frames = [k for k, value in enumerate(energy) if value > max(energy) / 100]
        start, end = (
            (64 * loud_frames[0], min(len(y), 64 * loud_frames[-1] + 64))
            if loud_frames
            else (0, len(y))
        )
        expected.append(
            (clip_id, rate, start, end, pad_or_truncate(y[start:end], rate))
        )
    assert_rows(jobs.prepare_clips(spark, folder), expected, 1e-7)


def test_prepare_clips_applies_start_offset(spark, odd_dir):
    prepared = index_by_key(
        jobs.prepare_clips(spark, odd_dir, from_second=2.5), "clip_id"
    )
    assert np.allclose(
        prepared[2]["samples"],
        pad_or_truncate(load_valid_clips(odd_dir)[2]["mono"][10_000:], 4000),
    )
    assert not any(prepared[1]["samples"])


def test_segment_clips_matches_reference(spark, folder):
    expected = []
    for clip_id, row in load_valid_clips(folder).items():
        y, rate = row["mono"], row["sample_rate"]
        for sec, start in enumerate(range(0, len(y), rate)):
            expected.append(
                (
                    clip_id,
                    sec,
                    min(rate, len(y) - start),
                    pad_or_truncate(y[start:], rate),
                )
            )
    assert_rows(jobs.segment_clips(spark, folder), expected, 1e-7)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_augment_clips_applies_gain_noise_or_echo(spark, request, tables):
    folder = request.getfixturevalue(tables)
    clips = load_valid_clips(folder, "chords")
    variants = index_by_key(jobs.augment_clips(spark, folder), "clip_id")
    assert variants.keys() == clips.keys()
    for clip_id, variant in variants.items():
        y, amount, samples = (
            clips[clip_id]["y"],
            variant["amount"],
            np.array(variant["samples"]),
        )
        assert variant["length"] == len(samples) == len(y)
        if variant["transform"] == "gain":
            assert 0.7 <= amount <= 1.3 and np.allclose(samples, amount * y, atol=1e-6)
        elif variant["transform"] == "noise":
            assert 0 <= amount <= 0.005 * max(y.max(), 0)
            assert np.std(samples - y) == pytest.approx(
                amount, rel=4 / math.sqrt(len(y)), abs=1e-7
            )
        else:
            delay = clips[clip_id]["sample_rate"] // 10
            echo = [
                sum(y[j] for j in (i, i - delay, i - 2 * delay) if j >= 0) / 2
                for i in range(len(y))
            ]
            assert amount is None and np.allclose(samples, echo, atol=1e-6)
    counts = Counter(variant["transform"] for variant in variants.values())
    assert all(
        abs(counts[name] - len(clips) / 3) < 2 * math.sqrt(len(clips))
        for name in ("gain", "noise", "echo")
    )


def test_extend_clips_matches_reference(spark, folder, out):
    expected = []
    for clip_id, row in load_valid_clips(folder, "chords").items():
        y = row["samples"]
        onsets = {
            onset for onset in row["onsets"] or [] if onset and 1 <= onset <= len(y)
        }
        cuts = sorted(
            min(range(max(onset - 2000, 0), onset), key=y.__getitem__)
            for onset in onsets
        )
        segments = [y[start:end] for start, end in zip([0, *cuts], [*cuts, len(y)])]
        if cuts:
            segments[-1] = segments[-1][
                : int(np.mean([len(segment) for segment in segments[:-1]]))
            ]
        forward = y if "strum" in row["file_name"].lower() else sum(segments, [])
        for (is_reversed, base), factor in product(
            [(False, forward), (True, sum(segments[::-1], [])[:-1])], (2, 3)
        ):
            moment = math.fsum(i * value for i, value in enumerate(base * factor, 1))
            metadata = clip_id, is_reversed, factor, factor * len(base), moment
            expected.append((*metadata, row["sample_rate"], base * factor))
    assert_rows(
        jobs.extend_clips(spark, folder, out), [row[:-2] for row in expected], 1e-6
    )
    stored_df = unpack_pcm(Warehouse(spark, out).read("extended_clips"))
    columns = [
        "clip_id",
        "reversed",
        "factor",
        "length",
        "moment",
        "sample_rate",
        "samples",
    ]
    assert_rows(stored_df.select(columns), expected, 1e-6)
    assert len(index_by_key(stored_df.select("variant_id"), "variant_id")) == len(
        expected
    )


def assert_mixed(row, clips, noise_folder):
    y = clips[row["clip_id"]]["y"]
    noise = clips[row["noise_id"]]["y"]
    assert clips[row["noise_id"]]["folder"] == noise_folder
    assert (
        0
        <= row["offset"]
        <= (len(noise) - len(y) if len(noise) >= len(y) else len(noise) - 1)
    )
    mix = y + row["gain"] * np.resize(np.roll(noise, -row["offset"]), len(y))
    assert (row["length"], row["rms"]) == (
        len(y),
        pytest.approx(math.sqrt(np.mean(mix**2))),
    )
    assert np.allclose(row["samples"], mix, atol=1e-6)


def test_mix_noise_matches_reference(spark, odd_dir, out):
    metadata_df = jobs.mix_noise(spark, odd_dir, out)
    clips = load_valid_clips(odd_dir)
    mixes = index_by_key(
        unpack_pcm(Warehouse(spark, out).read("noise_mixes")), "variant_id"
    )
    assert len(mixes) == metadata_df.count() == 5 * 5 * 5
    for row in mixes.values():
        assert_mixed(row, clips, "world_sounds")
    assert (
        metadata_df.select("clip_id", "repeat", "noise_id", "offset").distinct().count()
        == 5 * 5
    )
    assert_rows(
        metadata_df.select("noise_id", "noise_name").distinct(),
        [(20, "rain_roof_heavy"), (21, "wind")],
    )


def test_mixes_are_empty_without_valid_noise_clips(spark, tmp_path):
    folder = write_table(
        tmp_path, "audio_clips", [clip(1, [0.5]), clip(2, None, "white_noise")]
    )
    assert (
        jobs.mix_noise(spark, folder).isEmpty()
        and jobs.resume_white_noise(spark, folder).isEmpty()
    )


def test_white_noise_resumes_after_interruption(spark, data_dir, out):
    partial_count = jobs.add_white_noise(
        spark, data_dir, out, batches=4, stop_after=2
    ).count()
    resumed_df = jobs.resume_white_noise(spark, data_dir, out)
    assert (
        0
        < partial_count
        < resumed_df.count()
        == len(load_valid_clips(data_dir, "chords", "mixed"))
    )
    assert_dataframes_equal(
        resumed_df, jobs.add_white_noise(spark, data_dir, batches=1)
    )
    clips = load_valid_clips(data_dir)
    for row in index_by_key(
        unpack_pcm(Warehouse(spark, out).read("white_noise_mixes")), "clip_id"
    ).values():
        assert_mixed(row, clips, "white_noise")
    assert {row["gain"] for row in records(resumed_df)} == {0.05, 0.1, 0.2, 0.5, 1}


@pytest.mark.parametrize(
    "job",
    [
        jobs.augment_clips,
        jobs.mix_noise,
        jobs.mask_features,
        jobs.build_augmented_corpus,
    ],
)
def test_random_jobs_do_not_depend_on_the_input_order(spark, small_dir, tmp_path, job):
    shuffled_dir = copy_shuffled_tables(
        spark, small_dir, tmp_path, "audio_clips", "chord_catalog"
    )
    assert_dataframes_equal(job(spark, small_dir), job(spark, shuffled_dir))


def test_mel_spectrograms_match_reference(spark, folder):
    expected = [
        (clip_id, frame, list(power[frame]), list(decibels[frame]), centroids[frame])
        for clip_id, power, decibels, centroids in reference_spectrograms(folder)
        for frame in range(len(power))
    ]
    assert_rows(jobs.mel_spectrograms(spark, folder), expected, 1e-7)


def test_rerun_appends_only_new_spectrograms(spark, odd_dir, tmp_path, out):
    jobs.mel_spectrograms(
        spark,
        write_table(tmp_path / "earlier", "audio_clips", make_edge_case_clips()[:2]),
        out,
    )
    assert_dataframes_equal(
        jobs.mel_spectrograms(spark, odd_dir, out),
        jobs.mel_spectrograms(spark, odd_dir),
    )
    reasons = [
        "undecoded",
        "empty",
        "bad_samples",
        "bad_samples",
        "bad_rate",
        "bad_rate",
        "undecoded",
    ]
    quarantined_df = Warehouse(spark, out).read("unusable_clips")
    assert_rows(
        quarantined_df.select("clip_id", "reason"), zip([*range(7, 13), 22], reasons)
    )


def test_cepstra_and_pooled_features_match_reference(spark, folder):
    dct_matrix = [
        [
            math.cos(math.pi * k * (2 * band + 1) / 256)
            * math.sqrt((2 if k else 1) / 128)
            for k in range(40)
        ]
        for band in range(128)
    ]
    per_clip, per_frame = [], []
    for clip_id, power, decibels, _ in reference_spectrograms(folder):
        cepstra = (decibels + 10 * math.log10(max(power.max(), 1e-10))) @ dct_matrix
        pooled = (
            power.mean(axis=0),
            power.sum(axis=0),
            power.max(axis=0),
            cepstra.mean(axis=0),
        )
        per_clip.append((clip_id, len(power), *map(list, pooled)))
        per_frame += [
            (clip_id, frame, list(cepstrum)) for frame, cepstrum in enumerate(cepstra)
        ]
    assert_rows(jobs.pooled_clip_features(spark, folder), per_clip, 1e-7)
    assert_rows(jobs.cepstral_frames(spark, folder), per_frame, 1e-7)


def test_band_moments_and_standardization_match_reference(spark, folder, out):
    clips = list(reference_spectrograms(folder))
    mean = np.mean([power.mean(axis=0) for _, power, _, _ in clips], axis=0)
    stddev = np.sqrt(
        np.mean([(power**2).mean(axis=0) for _, power, _, _ in clips], axis=0) - mean**2
    )
    assert_rows(
        jobs.band_moments(spark, folder, out),
        [(b, len(clips), mean[b], stddev[b]) for b in range(128)],
    )
    expected = []
    for clip_id, power, decibels, _ in clips:
        z_scores, min_max = (power - mean) / stddev, (decibels - decibels.min()) / (
            np.ptp(decibels) or 1
        )
        expected += [
            (clip_id, frame, list(z_scores[frame]), list(min_max[frame]))
            for frame in range(len(power))
        ]
    assert_rows(jobs.standardize_features(spark, folder, out), expected, 1e-7)


def test_mask_features_matches_reference(spark, folder):
    masked = index_by_key(jobs.mask_features(spark, folder), "clip_id")
    for clip_id, power, _, _ in reference_spectrograms(folder):
        row = masked.pop(clip_id)
        expected = np.zeros((50, 128))
        bands = range(row["band_start"], row["band_start"] + row["band_width"])
        frames = range(row["frame_start"], row["frame_start"] + row["frame_width"])
        assert row["frames"] == len(power) and len(bands) < 15 and len(frames) < 35
        assert (
            0 <= bands.start <= bands.stop <= 128
            and 0 <= frames.start <= frames.stop <= 50
        )
        for frame, band in product(range(min(50, len(power))), range(128)):
            if frame not in frames and band not in bands:
                index = 49 - frame if row["flip_time"] else frame, (
                    127 - band if row["flip_bands"] else band
                )
                expected[index] = power[frame, band]
        assert np.allclose(row["matrix"], expected, rtol=1e-6)
    assert not masked


def test_dominant_region_matches_reference(spark, folder):
    expected = []
    for clip_id, _, decibels, _ in reference_spectrograms(folder):
        threshold, regions = np.percentile(decibels, 76), []
        unvisited = {
            (int(band), int(frame)) for frame, band in np.argwhere(decibels > threshold)
        }
        while unvisited:
            regions.append([min(unvisited)])
            unvisited.remove(regions[-1][0])
            for band, frame in regions[-1]:
                neighbors = unvisited & {
                    (band - 1, frame),
                    (band + 1, frame),
                    (band, frame - 1),
                    (band, frame + 1),
                }
                regions[-1] += neighbors
                unvisited -= neighbors
        if regions:
            bands, frames = zip(*max(regions, key=len))
            bounding_box = min(bands), max(bands), min(frames), max(frames)
            expected.append(
                (clip_id, threshold, len(regions), len(bands), *bounding_box)
            )
    assert_rows(jobs.dominant_region(spark, folder), expected, 1e-7)


def test_harmonic_features_of_pure_tone_and_noise(spark, tmp_path):
    noise = np.random.default_rng(0).uniform(-1, 1, 8000)
    clips = [clip(1, tone(440, 8000, 4000), rate=4000), clip(2, noise, rate=4000)]
    folder = write_table(tmp_path, "audio_clips", clips)
    features = index_by_key(jobs.harmonic_feature_table(spark, folder), "clip_id")
    assert features[1]["frames"] == 9
    assert features[1]["chroma"][4] == pytest.approx([0] * 9 + [1, 0, 0], abs=1e-6)
    assert features[1]["tonal_centroid"][4] == pytest.approx(
        [1, 0, -1, 0, 0, 0.5], abs=1e-6
    )
    assert np.argmax(features[1]["contrast"][4]) == 4
    assert features[1]["contrast"][4][4] > 50 > max(features[2]["contrast"][4])


def test_harmonic_features_resume_after_interruption(spark, odd_dir, out):
    partial_count = jobs.harmonic_feature_table(
        spark, odd_dir, out, batches=4, stop_after=1
    ).count()
    features = index_by_key(jobs.harmonic_feature_table(spark, odd_dir, out), "clip_id")
    assert (
        0 < partial_count < len(features)
        and features.keys() == load_valid_clips(odd_dir).keys()
    )
    assert all(
        np.isfinite(row[name]).all()
        for row in features.values()
        for name in ("chroma", "contrast")
    )


def test_decode_failures_are_written_to_error_table(spark, tmp_path, out):
    (tmp_path / "deep").mkdir()
    for name, content in {
        "deep/a.txt": "0.5 -0.75 inf",
        "b.txt": "nan",
        "c.txt": "garbled",
        "d.dat": "1",
    }.items():
        (tmp_path / name).write_text(content)

    def decoder(content):
        return [float(token) for token in content.split()]

    metadata_df = jobs.decode_media_files(
        spark, str(tmp_path), out, decoder=decoder, extension="txt"
    )
    expected = [
        ("a", "a.png", 13, True, 3, 0.75),
        ("b", "b.png", 3, True, 1, None),
        ("c", "c.png", 7, False, None, None),
    ]
    assert_rows(metadata_df, expected)
    (error,) = records(Warehouse(spark, out).read("decode_errors"))
    assert error["path"].endswith("c.txt") and "garbled" in error["error"]


@pytest.mark.parametrize("target", [16_000, 2000, 1234])
def test_resample_clips_matches_reference(spark, odd_dir, target):
    clips = load_valid_clips(odd_dir)
    actual = index_by_key(jobs.resample_clips(spark, odd_dir, target), "clip_id")
    assert actual.keys() == clips.keys()
    for clip_id, row in actual.items():
        x = clips[clip_id]["mono"]
        rate = clips[clip_id]["sample_rate"]
        assert row["source_rate"] == rate and row["length"] == len(
            row["samples"]
        ) == math.ceil(len(x) * target / rate)
        for j in {*range(0, row["length"], 97), row["length"] - 1}:
            u = (bandwidth := 0.99 * min(rate, target)) * (
                np.arange(len(x)) / rate - j / target
            )
            weights = (
                (abs(u) < 6)
                * bandwidth
                / rate
                * np.sinc(u)
                * np.cos(np.pi * u / 12) ** 2
            )
            assert row["samples"][j] == pytest.approx(
                x[j] if rate == target else x @ weights, abs=1e-6
            )


def test_split_clip_notes_matches_reference(spark, folder):
    expected = []
    for clip_id, row in load_valid_clips(folder, "chords").items():
        x = row["mono"]
        energy = [
            (x[max(64 * k - 256, 0) : 64 * k + 256] ** 2).sum()
            for k in range(len(x) // 64 + 1)
        ]
        loud_frames = [
            k for k, value in enumerate(energy) if value > max(energy) / 1000
        ]
        first, end = (
            (64 * loud_frames[0], min(len(x), 64 * loud_frames[-1] + 64))
            if loud_frames
            else (0, len(x))
        )
        onsets = {
            onset for onset in row["onsets"] or [] if onset and first < onset <= end
        }
        cuts = sorted(
            min(range(max(onset - 2000, first), onset), key=x.__getitem__)
            for onset in onsets
        )
        last = min(end, cuts[-1] + (cuts[-1] - first) // len(cuts)) if cuts else end
        for note, (start, stop) in enumerate(zip([first, *cuts], [*cuts, last])):
            expected.append(
                (clip_id, note, first, end, start, stop - start, list(x[start:stop]))
            )
    assert_rows(jobs.split_clip_notes(spark, folder), expected, 1e-7)


def test_images_are_rendered_incrementally_and_moments_cover_all_runs(
    spark, odd_dir, tmp_path, out
):
    jobs.spectrogram_images(
        spark,
        write_table(tmp_path / "earlier", "audio_clips", make_edge_case_clips()[:2]),
        out,
    )
    mtimes = {path: path.stat().st_mtime_ns for path in Path(out).rglob("*.png")}
    stats_df = jobs.spectrogram_images(spark, odd_dir, out)
    images = {}
    assert len(mtimes) == 2 and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }
    for clip_id, _, decibels, _ in reference_spectrograms(odd_dir):
        levels, n = np.floor(
            255 * (decibels - decibels.min()) / (np.ptp(decibels) or 1) + 0.5
        ), len(decibels)
        pixels = [
            [levels[c * n // 448, 127 - r * 128 // 448] for c in range(1, 448, 2)]
            for r in range(1, 448, 2)
        ]
        png = next(Path(out).rglob(f"{clip_id}.png")).read_bytes()
        assert png[:29] == b"\x89PNG\r\n\x1a\n" + struct.pack(
            ">I4sII5B", 13, b"IHDR", 224, 224, 8, 0, 0, 0, 0
        )
        assert list(zlib.decompress(png[41:-16])) == [
            level for row in pixels for level in [0, *row]
        ]
        images[clip_id, f"{clip_id}.png", n] = np.array(pixels)
    moments = np.mean(list(images.values())) / 255, np.std(list(images.values())) / 255
    assert_rows(
        stats_df,
        [
            (*key, list(p.mean(axis=1)), list(p.mean(axis=0)), *moments)
            for key, p in images.items()
        ],
    )


def test_archive_restore_flags_missing_and_corrupt_files(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr("manifest.csv", "file_path,tone\na.wav,A\nb.wav,\nc.wav,C\n")
        with archive.open("a.wav", "w") as member, wave.open(member, "wb") as wav_file:
            wav_file.setparams((1, 2, 8000, 2, "NONE", ""))
            wav_file.writeframes(struct.pack("<2h", -32768, 16384))
        # These two files are intentionally corrupt.
        archive.writestr("b.wav", b"BAD")
        archive.writestr("c.wav", archive.read("a.wav")[:-2])
    with zipfile.ZipFile(tmp_path / "two.zip", "w") as archive:
        archive.writestr("manifest.csv", "file_path,tone\na.wav,G\n")
    expected = [
        ("a.wav", "one.zip", "A", "decoded", 8000, [-1.0, 0.5]),
        ("b.wav", "one.zip", None, "broken", None, None),
        ("c.wav", "one.zip", "C", "broken", None, None),
        ("a.wav", "two.zip", "G", "missing", None, None),
    ]
    assert_rows(jobs.restore_sound_archives(spark, str(tmp_path)), expected)
    metadata_df = jobs.decode_media_files(
        spark, str(tmp_path), decoder=list, extension="wav", zipped=True
    )
    assert_rows(
        metadata_df.select("stem", "sample_count"), [("a", 48), ("b", 3), ("c", 46)]
    )


def test_tiled_dominant_regions_match_untiled(spark, small_dir):
    untiled_df = jobs.dominant_region(spark, small_dir)
    tiled_df = jobs.loud_regions(spark, small_dir, tile=3).filter("is_dominant")
    assert_rows(tiled_df.select(*untiled_df.columns), untiled_df.collect())
