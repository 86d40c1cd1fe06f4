"""Test that large values reach Python workers in small Arrow batches, regardless of partition size."""

import zipfile

from gleanery.plans.audio import jobs as audio
from gleanery.plans.housing import jobs as housing
from gleanery.plans.web import homes
from tests.support import read_table_rows, write_table

MAX_BATCH_BYTES = 4 << 20


def with_batch_size_check(func):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > MAX_BATCH_BYTES:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    return lambda df, *args: func(
        df.coalesce(1).mapInArrow(check_batch_sizes, df.schema), *args
    )


def test_archive_members_are_decoded_in_small_batches(spark, tmp_path, monkeypatch):
    # The archive members are synthetic and contain no audio.
    with zipfile.ZipFile(tmp_path / "one.zip", "w") as archive:
        archive.writestr(
            "manifest.csv",
            "file_path,tone\n" + "".join(f"{i}.wav,A\n" for i in range(24)),
        )
        for i in range(24):
            archive.writestr(f"{i}.wav", bytes(500_000))
    monkeypatch.setattr(audio, "map_records", with_batch_size_check(audio.map_records))
    assert audio.restore_sound_archives(spark, str(tmp_path)).count() == 24


def test_search_pages_are_parsed_in_small_batches(
    spark, small_dir, tmp_path, monkeypatch
):
    page = next(
        row
        for row in read_table_rows(small_dir, "web_pages")
        if row["kind"] == "property"
    )
    write_table(
        tmp_path,
        "web_pages",
        [page | {"page_id": page_id, "html": "x" * 500_000} for page_id in range(24)],
    )
    folder = write_table(
        tmp_path, "listing_snapshots", read_table_rows(small_dir, "listing_snapshots")
    )
    monkeypatch.setattr(
        homes, "listing_rows", with_batch_size_check(homes.listing_rows)
    )
    assert (
        housing.property_yield_refresh(spark, folder).count()
        == housing.gross_yield(spark, folder).count()
    )
