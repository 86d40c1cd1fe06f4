"""Render spectrograms as square grayscale images for use with image classifiers."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.operators.array_rows import map_arrays
from gleanery.plans.audio.spectra import (
    BANDS,
    AUDIO_COLUMNS,
    mel_power,
    scaled_decibels,
)
from gleanery.sources.files import open_output_file

IMAGE_SIZE = 224
WHITE = 255
IMAGES_PER_FOLDER = 10_000


def write_images(clips: DataFrame, folder_uri: str) -> DataFrame:
    """Write each clip's PNG from the task that read it, and return image metadata. Task retries are idempotent."""

    def render(samples: np.ndarray, rate: int, path: str) -> Iterator[tuple]:
        mel_db = scaled_decibels(mel_power(samples, rate))
        frame_idx, band_idx = (
            (2 * np.arange(IMAGE_SIZE) + 1) * size // (2 * IMAGE_SIZE)
            for size in (len(mel_db), BANDS)
        )
        pixels = np.floor(
            WHITE * mel_db[frame_idx].T[BANDS - 1 - band_idx] + 0.5
        ).astype(np.int64)
        with open_output_file(path) as file:
            file.write(encode_grayscale_png(pixels))
        yield len(mel_db), pixels.mean(axis=1), pixels.mean(axis=0), pixels.sum(), (
            pixels**2
        ).sum()

    clips_with_paths = clips.withColumn(
        "image_name", F.expr("clip_id || '.png'")
    ).withColumn(
        "path",
        F.concat_ws(
            "/",
            F.lit(folder_uri),
            F.expr(f"clip_id div {IMAGES_PER_FOLDER}"),
            "image_name",
        ),
    )
    schema = "frames int, row_means array<double>, column_means array<double>, levels bigint, squares bigint"
    return map_arrays(
        clips_with_paths,
        [*AUDIO_COLUMNS, "path"],
        render,
        schema,
        ["clip_id", "image_name", "path"],
    )


def with_pixel_moments(images: DataFrame) -> DataFrame:
    """Add the corpus-wide pixel mean and population standard deviation, on a 0 to 1 scale, using exact sums."""
    sums = images.selectExpr(
        f"cast(count(*) * {IMAGE_SIZE**2} as decimal(18,0)) AS n",
        "cast(sum(levels) as decimal(19,0)) AS levels",
        "sum(cast(squares as decimal(11,0))) AS squares",
    )
    moments = sums.selectExpr(
        f"""struct(try_divide(double(levels), {WHITE} * n) AS corpus_mean,
                   try_divide(sqrt(n * squares - levels * levels), {WHITE} * n) AS corpus_std)"""
    )
    return images.withColumn("moments", moments.scalar()).select(
        *images.drop("levels", "squares").columns, "moments.*"
    )


def encode_grayscale_png(pixels: np.ndarray) -> bytes:
    """Encode pixels as an 8-bit grayscale PNG with no scanline filtering."""

    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(">IIB4x", *pixels.shape[::-1], 8)
    scanlines = np.pad(pixels.astype(np.uint8), ((0, 0), (1, 0))).tobytes()
    return (
        b"\x89PNG\r\n\x1a\n"
        + pack_chunk(b"IHDR", header)
        + pack_chunk(b"IDAT", zlib.compress(scanlines))
        + pack_chunk(b"IEND", b"")
    )
