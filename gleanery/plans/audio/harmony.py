"""Features of pitch and harmony. Frames last half a second at any rate, to tell low semitones apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from gleanery.operators.array_rows import map_arrays
from gleanery.plans.audio.spectra import POWER_FLOOR, AUDIO_COLUMNS, stft_magnitudes

# The pitch profile covers five octaves of MIDI notes, from the C below a guitar's lowest string.
LOWEST_NOTE, NOTES = 36, 60
# Contrast compares the strongest and weakest 2% of the bins in each octave below the highest frequency.
CONTRAST_BANDS, CONTRAST_SHARE = 7, 0.02
# The circles of fifths, minor thirds and major thirds (Harte et al., 2006): turns per semitone, radius.
TONAL_CIRCLES = ((7 / 12, 1.0), (3 / 4, 1.0), (1 / 3, 0.5))


def compute_pitch_profiles(clips: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Each row's ``profile``: the share of its loudness at each semitone, pooled over time."""

    def profile(samples: np.ndarray, rate: int) -> Iterator[tuple]:
        spectrum, notes = _compute_pitch_spectrum(samples, rate)
        heard = (notes >= LOWEST_NOTE) & (notes < LOWEST_NOTE + NOTES)
        energy = np.bincount(
            notes[heard] - LOWEST_NOTE, (spectrum[:, heard] ** 2).mean(axis=0), NOTES
        )
        yield (_normalize(np.sqrt(energy), np.sum),)

    return map_arrays(clips, AUDIO_COLUMNS, profile, "profile array<double>", keep)


def compute_harmonic_features(clips: DataFrame) -> DataFrame:
    """Per clip, three matrices with one array per frame.

    ``chroma`` is the energy of the twelve pitch classes from C, relative to the strongest. ``contrast``
    is the level of each octave's peaks over its valleys, in decibels, lowest octave first.
    ``tonal_centroid`` places the chroma on three circles, where related chords lie close together.
    """
    angles = [
        (2 * np.pi * turns * np.arange(12), radius) for turns, radius in TONAL_CIRCLES
    ]
    circles = np.column_stack(
        [radius * wave(angle) for angle, radius in angles for wave in (np.sin, np.cos)]
    )

    def matrices(samples: np.ndarray, rate: int) -> Iterator[tuple]:
        spectrum, notes = _compute_pitch_spectrum(samples, rate)
        chroma = spectrum**2 @ np.eye(12)[notes % 12]
        octaves = np.split(
            spectrum, len(notes) >> np.arange(CONTRAST_BANDS - 1, 0, -1), axis=1
        )
        contrast = np.column_stack([_spectral_contrast(octave) for octave in octaves])
        yield len(spectrum), _normalize(chroma, np.max), contrast, _normalize(
            chroma, np.sum
        ) @ circles

    names = [
        f"{name} array<array<float>>"
        for name in ("chroma", "contrast", "tonal_centroid")
    ]
    return map_arrays(
        clips,
        AUDIO_COLUMNS,
        matrices,
        f"frames int, {', '.join(names)}",
        ["clip_id", "sample_rate"],
    )


def _compute_pitch_spectrum(
    samples: np.ndarray, rate: int
) -> tuple[np.ndarray, np.ndarray]:
    """The magnitudes of all bins above 0 Hz, and the MIDI note nearest to each bin."""
    hop = max(rate // 4, 2**CONTRAST_BANDS)
    hertz = np.fft.rfftfreq(2 * hop, 1 / rate)[1:]
    notes = np.rint(69 + 12 * np.log2(hertz / 440)).astype(int)
    return stft_magnitudes(samples, 2 * hop, hop, "constant")[:, 1:], notes


def _normalize(values: np.ndarray, of: Callable[..., np.ndarray]) -> np.ndarray:
    whole = of(values, axis=-1, keepdims=True)
    return values / np.where(whole > 0, whole, 1)


def _spectral_contrast(octave: np.ndarray) -> np.ndarray:
    ordered = np.sort(octave, axis=1)
    bins = max(1, round(CONTRAST_SHARE * octave.shape[1]))
    peaks = ordered[:, -bins:].mean(axis=1)
    valleys = ordered[:, :bins].mean(axis=1)
    return 10 * np.log10(
        np.maximum(peaks, POWER_FLOOR) / np.maximum(valleys, POWER_FLOOR)
    )
