"""Small synthetic audio clips for tests, including edge cases."""

import math

import numpy as np

from tests.support import read_table_rows


def clip(
    clip_id,
    samples,
    folder="chords",
    rate=2000,
    name="t_EADGBE_guitarAmslow1.mp3",
    **overrides,
):
    samples = samples.tolist() if isinstance(samples, np.ndarray) else samples
    return {
        "clip_id": clip_id,
        "folder": folder,
        "file_name": name,
        "sample_rate": rate,
        "samples": samples,
    } | overrides


def tone(frequency_hz, num_samples, rate=2000):
    return 0.5 * np.sin(2 * np.pi * frequency_hz * np.arange(num_samples) / rate)


def make_edge_case_clips():
    noise = np.random.default_rng(0).uniform(-1, 1, 12_000)
    return [
        clip(
            1,
            np.pad(tone(440, 700), (900, 1500)),
            onsets=[900, 900, 1300, 0, 9999, None],
        ),
        clip(
            2,
            noise,
            rate=4000,
            samples_right=(-noise / 2).tolist(),
            onsets=[12_000, 3000],
            name="a STRUM.mp3",
        ),
        clip(3, np.zeros(2000), samples_right=[1.0]),
        clip(4, [-0.25], onsets=[1], samples_right=[math.nan]),
        clip(5, noise[:201], rate=7, onsets=[]),
        clip(6, noise[:200], "mixed"),
        clip(7, None),
        clip(8, []),
        clip(9, [0.1, None]),
        clip(10, [0.1, math.inf]),
        clip(11, [0.1], rate=0),
        clip(12, [0.1], rate=None),
        clip(20, noise[:50], "world_sounds", name="Rain - Roof, heavy 2.v1.mp3"),
        clip(21, noise[:5000], "world_sounds", name="Wind"),
        clip(22, None, "world_sounds"),
        clip(23, noise[:700], "white_noise"),
    ]


def load_valid_clips(data_dir, *clip_folders):
    """Return valid clips keyed by ID, adding ``y`` (the samples) and ``mono`` (the mean of both channels)."""

    def is_valid_signal(values):
        return bool(values) and None not in values and np.isfinite(values).all()

    clips = {}
    for row in read_table_rows(data_dir, "audio_clips"):
        if (
            (row["sample_rate"] or 0) > 0
            and is_valid_signal(row["samples"])
            and (not clip_folders or row["folder"] in clip_folders)
        ):
            y = np.array(row["samples"])
            right = row["samples_right"]
            mono = (
                (y + right) / 2
                if is_valid_signal(right) and len(right) == len(y)
                else y
            )
            clips[row["clip_id"]] = row | {"y": y, "mono": mono}
    return clips
