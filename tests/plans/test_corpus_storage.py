"""Test the I/O and storage footprint of the augmented corpus."""

from pathlib import Path

import pyarrow.parquet as pq

from gleanery.plans.audio import jobs
from gleanery.sources.warehouse import Warehouse


def get_compression_codecs(warehouse, table_name):
    footers = [
        pq.read_metadata(path)
        for folder in warehouse.folders(table_name)
        for path in Path(folder).glob("*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_noise_mixes_use_zstd_compression(spark, small_dir, out):
    jobs.mix_noise(spark, small_dir, out)
    assert get_compression_codecs(Warehouse(spark, out), "noise_mixes") == {"ZSTD"}
