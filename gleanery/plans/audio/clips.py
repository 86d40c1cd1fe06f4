"""Audio clip decoding, validation and preprocessing into model inputs."""

from __future__ import annotations

import io
import math
import wave
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.vectors import all_finite, pad_or_truncate
from gleanery.operators.array_rows import map_arrays

# Frame length and hop length, in samples, of the centred frames used for silence detection.
SILENCE_FRAME, SILENCE_HOP = 512, 64
# Sample values rarely repeat, so Parquet dictionary encoding only adds overhead.
SIGNAL_FILE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Augmented variants are many times the size of their sources, which justifies a stronger lossless codec.
VARIANT_FILE_OPTIONS = SIGNAL_FILE_OPTIONS | {"compression": "zstd"}
# Resampling filter: cutoff as a fraction of the lower Nyquist frequency, and zero crossings on each side.
ROLL_OFF, ZERO_CROSSINGS = 0.99, 6


def to_pcm(samples: np.ndarray) -> bytes:
    """Encode samples as little-endian 32-bit floats.

    Generated audio is stored this way in a ``pcm`` column, because Parquet writes a single binary value
    many times faster than an array.
    """
    return samples.astype("<f4").tobytes()


def unpack_pcm(df: DataFrame) -> DataFrame:
    """Decode ``pcm`` into ``samples``, replacing it, so that generated audio works with the other operators."""
    keep_cols = [name for name in df.columns if name != "pcm"]
    return map_arrays(
        df,
        ["pcm"],
        lambda pcm: [(np.frombuffer(pcm, "<f4"),)],
        "samples array<float>",
        keep_cols,
    )


def is_valid_clip() -> Column:
    return F.expr("sample_rate IS NOT NULL AND sample_rate > 0") & all_finite("samples")


def usable(clips: DataFrame, *folders: str) -> DataFrame:
    """Return clips with a positive sample rate and only finite samples, restricted to ``folders`` if given."""
    return (clips.filter(F.col("folder").isin(*folders)) if folders else clips).filter(
        is_valid_clip()
    )


def unusable(clips: DataFrame) -> DataFrame:
    """Return the clips that fail validation, each with its rejection ``reason``."""
    reason = """CASE WHEN samples IS NULL THEN 'undecoded' WHEN size(samples) = 0 THEN 'empty'
                     WHEN sample_rate > 0 THEN 'bad_samples' ELSE 'bad_rate' END AS reason"""
    return clips.filter(~is_valid_clip()).selectExpr(
        "clip_id", "folder", "file_name", reason
    )


def mono_signal() -> Column:
    """Downmix to mono as doubles, averaging ``samples`` with the right channel if it is finite and equally long."""
    is_stereo = F.expr("size(samples_right) = size(samples)") & all_finite(
        "samples_right"
    )
    channel_mean = F.expr(
        "zip_with(samples, samples_right, (l, r) -> (double(l) + r) / 2)"
    )
    return F.when(is_stereo, channel_mean).otherwise(F.col("samples"))


def to_mono(clips: DataFrame) -> DataFrame:
    return clips.withColumn("samples", mono_signal().cast("array<float>"))


def decode_wav(content: bytes) -> dict[str, object]:
    """Decode a 16-bit PCM WAV file into ``sample_rate`` and mono ``samples``. Raises on any other format."""
    with wave.open(io.BytesIO(content)) as wav_file:
        if wav_file.getsampwidth() != 2:
            raise ValueError("not 16-bit sound")
        interleaved = np.frombuffer(wav_file.readframes(wav_file.getnframes()), "<i2")
        frames = interleaved.reshape(wav_file.getnframes(), wav_file.getnchannels())
        return {
            "sample_rate": wav_file.getframerate(),
            "samples": (frames.mean(axis=1) / 32768).astype(np.float32),
        }


def resample_mono(clips: DataFrame, target_rate: int) -> DataFrame:
    """Downmix each clip to mono and resample it to ``target_rate`` with Hann-windowed sinc interpolation."""

    def resample(samples: np.ndarray, rate: int) -> Iterator[tuple]:
        length = -(-len(samples) * target_rate // rate)
        yield length, (
            samples
            if rate == target_rate
            else np.concatenate(list(interpolate(samples, rate, length)))
        )

    def interpolate(
        samples: np.ndarray, rate: int, length: int
    ) -> Iterator[np.ndarray]:
        cutoff = ROLL_OFF * min(rate, target_rate) / rate
        radius = min(math.ceil(ZERO_CROSSINGS / cutoff), len(samples))
        frames = sliding_window_view(np.pad(samples, radius), 2 * radius + 1)
        chunk_size = max(1, (1 << 18) // radius)
        for start in range(0, length, chunk_size):
            centres, remainders = np.divmod(
                np.arange(start, min(start + chunk_size, length)) * rate, target_rate
            )
            # Polyphase filtering: output samples with the same fractional offset share their filter weights.
            phases, phase_idx = np.unique(remainders, return_inverse=True)
            offsets = cutoff * (
                np.arange(-radius, radius + 1) - phases[:, None] / target_rate
            )
            window = np.cos(np.pi * offsets / (2 * ZERO_CROSSINGS)) ** 2 * (
                abs(offsets) < ZERO_CROSSINGS
            )
            yield np.einsum(
                "ij,ij->i",
                frames[centres],
                (cutoff * np.sinc(offsets) * window)[phase_idx],
            )

    mono = clips.select(
        "clip_id",
        F.col("sample_rate").alias("source_rate"),
        mono_signal().alias("signal"),
    )
    schema = "length int, samples array<float>"
    return map_arrays(
        mono, ["signal", "source_rate"], resample, schema, ["clip_id", "source_rate"]
    )


def find_nonsilent_range(samples: np.ndarray, top_db: float) -> tuple[int, int]:
    """Return the sample range left after trimming silence (``top_db`` below the loudest frame) from both ends."""
    num_frames = len(samples) // SILENCE_HOP + 1
    radius = SILENCE_FRAME // SILENCE_HOP // 2
    squares = np.pad(samples**2, (0, num_frames * SILENCE_HOP - len(samples)))
    energy = np.convolve(
        squares.reshape(num_frames, -1).sum(axis=1), np.ones(2 * radius)
    )[radius - 1 :][:num_frames]
    nonsilent = np.flatnonzero(energy * 10 ** (top_db / 10) > energy.max())
    first_frame, last_frame = (
        (nonsilent[0], nonsilent[-1]) if len(nonsilent) else (0, num_frames)
    )
    return SILENCE_HOP * first_frame, min(len(samples), SILENCE_HOP * (last_frame + 1))


def extract_trimmed_second(
    clips: DataFrame, top_db: float = 20, offset_seconds: float = 0
) -> DataFrame:
    """Trim silence with ``find_nonsilent_range`` and extract one second of each clip, padding if needed."""

    def trim(samples: np.ndarray, rate: int) -> Iterator[tuple]:
        start, end = find_nonsilent_range(samples, top_db)
        yield start, end, samples[start + int(offset_seconds * rate) : end][:rate]

    schema = "trim_start int, trim_end int, samples array<float>"
    trimmed = map_arrays(
        clips, ["samples", "sample_rate"], trim, schema, ["clip_id", "sample_rate"]
    )
    return trimmed.withColumn("samples", pad_or_truncate("samples", "sample_rate"))


def split_into_seconds(clips: DataFrame) -> DataFrame:
    """Split clips into one row per ``sec``, zero-padding the last. ``filled`` is the sample count before padding."""
    segments = "transform(sequence(1, size(samples), sample_rate), start -> slice(samples, start, sample_rate))"
    return (
        clips.selectExpr(
            "* EXCEPT (samples)", f"posexplode({segments}) AS (sec, piece)"
        )
        .withColumns(
            {
                "filled": F.size("piece"),
                "samples": pad_or_truncate("piece", "sample_rate"),
            }
        )
        .drop("piece")
    )
