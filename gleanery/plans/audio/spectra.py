"""Mel spectrograms and derived features.

Per-clip features are computed map-side, because a clip's frames are many times larger than the clip itself.
Frames are shuffled only for ``find_loud_regions``, which is intended for recordings too long for a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.draws import random_int_below
from gleanery.operators.array_rows import map_arrays
from gleanery.operators.components import find_min_reachable
from gleanery.operators.quantiles import exact_quantiles, clamp_to_quantile_blocks
from gleanery.operators.regions import find_grid_regions, with_dominant_flag
from gleanery.session import get_shuffle_partitions, materialize_parquet

FRAME, HOP, BANDS, CEPSTRUM = 400, 200, 128, 40
POWER_FLOOR, DECIBEL_RANGE = 1e-10, 80
# Frame count of a masked spectrogram, and exclusive upper bounds on the frequency and time mask widths.
MASKED_FRAMES, BAND_MASK, FRAME_MASK = 50, 15, 35

AUDIO_COLUMNS = ["samples", "sample_rate"]
_FILTERS_BY_RATE: dict[int, np.ndarray] = {}
# Orthonormal DCT-II basis with shape (bands, coefficients).
_DCT_BASIS = np.cos(
    np.pi / BANDS * np.outer(np.arange(BANDS) + 0.5, np.arange(CEPSTRUM))
)
_DCT_BASIS /= np.linalg.norm(_DCT_BASIS, axis=0)


def filter_min_length(clips_df: DataFrame) -> DataFrame:
    """Keep clips that are long enough to be reflect-padded by half a frame."""
    return clips_df.filter(f"size(samples) > {FRAME // 2}")


def stft_magnitudes(
    samples: np.ndarray,
    frame_length: int = FRAME,
    hop_length: int = HOP,
    pad_mode: str = "reflect",
) -> np.ndarray:
    """Return STFT magnitudes with shape (frames, bins), using centred frames and a periodic Hann window."""
    frames = sliding_window_view(
        np.pad(samples, frame_length // 2, pad_mode), frame_length
    )[::hop_length]
    return np.abs(np.fft.rfft(frames * np.hanning(frame_length + 1)[:-1]))


def _get_mel_filterbank(sample_rate: int) -> np.ndarray:
    """Return cached unit-peak triangular filters, evenly spaced on the mel scale, with shape (bins, bands)."""
    if sample_rate not in _FILTERS_BY_RATE:
        if len(_FILTERS_BY_RATE) >= 64:
            _FILTERS_BY_RATE.clear()
        band_edges = 700 * np.expm1(
            np.linspace(0, np.log1p(sample_rate / 2 / 700), BANDS + 2)
        )
        band_edges[-1] = sample_rate / 2
        fft_freqs = np.arange(FRAME // 2 + 1)[:, None] * sample_rate / FRAME
        widths = np.diff(band_edges)
        rising = (fft_freqs - band_edges[:-2]) / widths[:-1]
        falling = (band_edges[2:] - fft_freqs) / widths[1:]
        _FILTERS_BY_RATE[sample_rate] = np.maximum(0, np.minimum(rising, falling))
    return _FILTERS_BY_RATE[sample_rate]


def mel_power(samples: np.ndarray, sample_rate: int) -> np.ndarray:
    return stft_magnitudes(samples) ** 2 @ _get_mel_filterbank(sample_rate)


def _power_to_db(power: np.ndarray) -> np.ndarray:
    return 10 * np.log10(np.maximum(power, POWER_FLOOR))


def _power_to_relative_db(power: np.ndarray) -> np.ndarray:
    decibels = _power_to_db(power)
    return np.maximum(decibels - decibels.max(), -DECIBEL_RANGE)


def scaled_decibels(power: np.ndarray) -> np.ndarray:
    """Convert power to decibels and min-max scale to [0, 1]. Constant input yields all zeros."""
    decibels = _power_to_relative_db(power)
    return (decibels - decibels.min()) / (np.ptp(decibels) or 1)


def mel_frames(clips_df: DataFrame) -> DataFrame:
    """Compute each frame's mel ``power``, ``decibels`` relative to the clip's peak, and spectral ``centroid``."""

    def compute_frames(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        spectrum = stft_magnitudes(samples)
        power = spectrum**2 @ _get_mel_filterbank(sample_rate)
        weighted_sums = spectrum @ np.fft.rfftfreq(FRAME, 1 / sample_rate)
        centroids = [
            weighted_sum / total if total else None
            for weighted_sum, total in zip(weighted_sums, spectrum.sum(axis=1))
        ]
        return zip(range(len(power)), power, _power_to_relative_db(power), centroids)

    schema = "frame int, power array<double>, decibels array<double>, centroid double"
    return map_arrays(clips_df, AUDIO_COLUMNS, compute_frames, schema, ["clip_id"])


def _compute_mfcc(power: np.ndarray) -> np.ndarray:
    return (_power_to_relative_db(power) + _power_to_db(power.max())) @ _DCT_BASIS


def compute_frame_mfcc(clips_df: DataFrame) -> DataFrame:
    """Compute ``mfcc``, the leading DCT coefficients of the log-mel spectrum, for each clip and frame."""

    def compute_frames(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        return enumerate(_compute_mfcc(mel_power(samples, sample_rate)))

    return map_arrays(
        clips_df,
        AUDIO_COLUMNS,
        compute_frames,
        "frame int, mfcc array<double>",
        ["clip_id"],
    )


def compute_pooled_features(
    clips_df: DataFrame, keep_cols: Sequence[str] = ("clip_id",)
) -> DataFrame:
    """Pool each clip over time into per-band mean, sum and max power, plus mean MFCCs."""

    def pool_frames(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        power = mel_power(samples, sample_rate)
        yield len(power), power.mean(axis=0), power.sum(axis=0), power.max(
            axis=0
        ), _compute_mfcc(power).mean(axis=0)

    vector_fields = [
        f"{name} array<double>"
        for name in ("mean_power", "sum_power", "max_power", "mean_mfcc")
    ]
    return map_arrays(
        clips_df,
        AUDIO_COLUMNS,
        pool_frames,
        f"frames int, {', '.join(vector_fields)}",
        keep_cols,
    )


def compute_band_moments(clips_df: DataFrame) -> DataFrame:
    """Compute each band's corpus-wide mean and population standard deviation, weighting all clips equally."""

    def compute_clip_moments(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        power = mel_power(samples, sample_rate)
        yield power.mean(axis=0), power.var(axis=0)

    # Sum the within-clip and between-clip variance to avoid the catastrophic cancellation of E[x^2] - E[x]^2.
    return (
        map_arrays(
            clips_df,
            AUDIO_COLUMNS,
            compute_clip_moments,
            "means array<double>, variances array<double>",
            ["clip_id"],
        )
        .selectExpr("posexplode(arrays_zip(means, variances)) AS (band, clip)")
        .groupBy("band")
        .agg(
            F.expr("count(*) AS clips"),
            F.expr("avg(clip.means) AS mean_power"),
            F.expr("sqrt(avg(clip.variances) + var_pop(clip.means)) AS std_power"),
        )
    )


def standardize_frames(clips_df: DataFrame, moments_df: DataFrame) -> DataFrame:
    """Compute each frame's power ``z_scores`` from corpus statistics, and its decibels min-max scaled per clip."""
    mean, std = np.zeros(BANDS), np.ones(BANDS)
    for row in moments_df.collect():  # Safe to collect: one row per band.
        mean[row["band"]], std[row["band"]] = row["mean_power"], row["std_power"] or 1

    def standardize_clip(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        power = mel_power(samples, sample_rate)
        return zip(range(len(power)), (power - mean) / std, scaled_decibels(power))

    return map_arrays(
        clips_df,
        AUDIO_COLUMNS,
        standardize_clip,
        "frame int, z_scores array<double>, min_max array<double>",
        ["clip_id"],
    )


def mask_spectrograms(clips_df: DataFrame, seed: int) -> DataFrame:
    """Pad or truncate each power spectrogram to a fixed length, then apply random frequency/time masks and flips."""

    def apply_masks(
        samples: np.ndarray, sample_rate: int, params: dict
    ) -> Iterator[tuple]:
        power = mel_power(samples, sample_rate)[:MASKED_FRAMES]
        matrix = np.pad(power, ((0, MASKED_FRAMES - len(power)), (0, 0)))
        matrix[:, params["band_start"] :][:, : params["band_width"]] = 0
        matrix[params["frame_start"] :][: params["frame_width"]] = 0
        yield (
            matrix[
                :: -1 if params["flip_time"] else 1,
                :: -1 if params["flip_bands"] else 1,
            ],
        )

    param_cols = {}
    for axis, size, width_limit in (
        ("band", BANDS, BAND_MASK),
        ("frame", MASKED_FRAMES, FRAME_MASK),
    ):
        width = random_int_below(width_limit, seed, f"{axis} width", "clip_id").cast(
            "int"
        )
        param_cols[f"{axis}_start"] = random_int_below(
            size + 1 - width, seed, f"{axis} start", "clip_id"
        ).cast("int")
        param_cols[f"{axis}_width"] = width
    param_cols |= {
        flip: random_int_below(2, seed, flip, "clip_id") == 1
        for flip in ("flip_time", "flip_bands")
    }
    with_params_df = clips_df.withColumns(
        {"frames": F.expr(f"int(size(samples) div {HOP} + 1)"), **param_cols}
    )
    input_exprs = [*AUDIO_COLUMNS, f"struct({', '.join(param_cols)})"]
    return map_arrays(
        with_params_df,
        input_exprs,
        apply_masks,
        "matrix array<array<float>>",
        ["clip_id", "frames", *param_cols],
    )


def find_dominant_regions(clips_df: DataFrame, percentile: int = 76) -> DataFrame:
    """Find the bounding box of each clip's largest connected component of cells above a loudness percentile."""

    def find_largest_region(samples: np.ndarray, sample_rate: int) -> Iterator[tuple]:
        decibels = _power_to_relative_db(mel_power(samples, sample_rate)).T
        rank, remainder = divmod(percentile * (decibels.size - 1), 100)
        lower, upper = np.sort(decibels, axis=None)[[rank, rank + (remainder > 0)]]
        is_loud = decibels > lower
        cell_ids = np.arange(decibels.size).reshape(decibels.shape)
        if is_loud.any():
            band_src = cell_ids[:-1][is_loud[:-1] & is_loud[1:]]
            frame_src = cell_ids[:, :-1][is_loud[:, :-1] & is_loud[:, 1:]]
            src = np.append(band_src, frame_src)
            dst = np.append(band_src + decibels.shape[1], frame_src + 1)
            labels = find_min_reachable(decibels.size, src, dst).reshape(decibels.shape)
            region_ids, sizes = np.unique(labels[is_loud], return_counts=True)
            bands, frames = np.nonzero(labels == region_ids[np.argmax(sizes)])
            threshold = lower + (upper - lower) * remainder / 100
            yield threshold, len(region_ids), len(
                bands
            ), bands.min(), bands.max(), frames.min(), frames.max()

    schema = "threshold double, regions int, cells int, band_min int, band_max int, frame_min int, frame_max int"
    return map_arrays(clips_df, AUDIO_COLUMNS, find_largest_region, schema, ["clip_id"])


def explode_spectrogram_cells(clips_df: DataFrame) -> DataFrame:
    """Explode spectrograms into ``(clip_id, frame, band, decibels)`` rows.

    Frames are repartitioned by ``clip_id`` before exploding, so aggregations and joins on it do not shuffle individual cells.
    """
    frames_df = mel_frames(clips_df).repartition(
        get_shuffle_partitions(clips_df), "clip_id"
    )
    return frames_df.selectExpr(
        "clip_id", "frame", "posexplode(decibels) AS (band, decibels)"
    )


def find_loud_regions(
    cells_df: DataFrame, percentile: int = 76, tile_size: int = BANDS
) -> DataFrame:
    """Find all connected components of cells above their clip's loudness percentile.

    ``cells_df`` is the output of ``explode_spectrogram_cells``. No task holds an entire clip in memory.
    """
    quantile = percentile / 100
    block = F.expr("floor(decibels)")
    clamped_df = clamp_to_quantile_blocks(
        cells_df, ["clip_id"], "decibels", quantile, block
    )
    thresholds_df = exact_quantiles(
        clamped_df, ["clip_id"], "decibels", {"threshold": quantile}, block
    )
    loud_cells_df = cells_df.join(thresholds_df.hint("shuffle_hash"), "clip_id").filter(
        "decibels > threshold"
    )
    regions_df = materialize_parquet(
        find_grid_regions(
            loud_cells_df, ["clip_id", "threshold"], "band", "frame", tile_size
        )
    )
    return with_dominant_flag(regions_df, ["clip_id"], "band", "frame")
