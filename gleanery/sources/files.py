"""I/O for directory trees of media files and ZIP archives. Each media file is one row, so it must be under 2 GB.

Archives can be any size: their members are distributed across tasks, and each task reads only its assigned members.
Tasks open archives and write files through PyArrow, which supports local and mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.text import base_name, without_extension
from gleanery.operators.array_rows import map_arrays
from gleanery.session import get_shuffle_partitions

# Target size of a chunk of archive members read together: uncompressed bytes, or member count if only names are known.
PORTION_BYTES, PORTION_MEMBERS = 64 << 20, 2000


def open_output_file(uri: str) -> pa.NativeFile:
    """Open a file for writing from within a task. The ``uri`` must have a scheme, as ``Warehouse.uri`` does."""
    file_system, path = _resolve_uri(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def scan_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Recursively read the files under ``root`` that have ``extension`` as ``(path, stem, bytes, content)``."""
    files = spark.read.load(
        root, "binaryFile", pathGlobFilter=f"*.{extension}", recursiveFileLookup=True
    )
    stem = without_extension(base_name("path")).alias("stem")
    return files.select("path", stem, files["length"].alias("bytes"), "content")


def scan_archives(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Read the members that have ``extension`` from all ZIP archives under ``root``.

    Returns the ``scan_files`` columns plus ``archive_path`` and ``member``. ``content`` is null for
    corrupt or encrypted members.
    """

    def read_members(path: str, indices: list[int]) -> Iterator[tuple]:
        with _open_archive(path) as archive:
            for member in (archive.filelist[index] for index in indices):
                yield member.filename, member.file_size, _read_member(archive, member)

    chunks = _portions(
        spark, root, lambda member: member.filename.endswith(f".{extension}")
    )
    schema = "member string, bytes bigint, content binary"
    return map_arrays(
        chunks, chunks.columns, read_members, schema, ["archive_path"]
    ).select(
        F.concat_ws("/", "archive_path", "member").alias("path"),
        without_extension(base_name("member")).alias("stem"),
        "bytes",
        "content",
        "archive_path",
        "member",
    )


def with_zip_member_content(lines: DataFrame, member_col: str) -> DataFrame:
    """Add the ``bytes`` and ``content`` of the member named by ``member_col`` in each row's ``archive_path``.

    Both are null if the member is missing, and ``content`` is null if it is corrupt. File contents are
    never shuffled.
    """

    def read_members(path: str, rows: list[dict]) -> Iterator[tuple]:
        with _open_archive(path) as archive:
            entries_by_name = {entry.filename: entry for entry in archive.filelist}
            for row in rows:
                entry = entries_by_name.get(row[member_col])
                yield row, entry and entry.file_size, entry and _read_member(
                    archive, entry
                )

    chunk_counts = lines.groupBy("archive_path").agg(
        F.expr(f"count(*) div {PORTION_MEMBERS} + 1 AS _portions")
    )
    chunk_id = F.pmod(F.xxhash64(*lines.columns), "_portions").alias("_portion")
    row_struct = F.struct(*lines.columns)
    bucketed = lines.join(chunk_counts, "archive_path").select(
        "archive_path", chunk_id, row_struct.alias("line")
    )
    chunks = (
        bucketed.repartition(get_shuffle_partitions(lines), "archive_path", "_portion")
        .groupBy("archive_path", "_portion")
        .agg(F.collect_list("line").alias("lines"))
    )
    schema = f"line struct<{lines.schema.toDDL()}>, bytes bigint, content binary"
    content_df = map_arrays(
        chunks, ["archive_path", "lines"], read_members, schema, ["_portion"]
    )
    return content_df.select("line.*", "bytes", "content")


def read_zipped_csv(
    spark: SparkSession, root: str, schema: str, sep: str = ","
) -> DataFrame:
    """Read all CSV members of the ZIP archives under ``root``, adding ``archive_path`` and its stem, ``archive``.

    Columns are matched to ``schema`` by each member's header: missing columns are null, and extra ones,
    such as a saved index, are dropped. Members are streamed in blocks rather than fully decompressed in memory.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {
            "read_options": arrow_csv.ReadOptions(
                use_threads=False, block_size=8 << 20
            ),
            "parse_options": arrow_csv.ParseOptions(
                delimiter=sep, newlines_in_values=True
            ),
            "convert_options": arrow_csv.ConvertOptions(
                column_types=arrow_schema,
                include_columns=arrow_schema.names,
                include_missing_columns=True,
                null_values=[""],
                strings_can_be_null=True,
            ),
        }
        for batch in batches:
            for chunk in batch.to_pylist():
                with _open_archive(path := chunk["archive_path"]) as archive:
                    for index in chunk["numbers"]:
                        for csv_batch in arrow_csv.open_csv(
                            archive.open(archive.filelist[index]), **options
                        ):
                            yield csv_batch.append_column(
                                "archive_path", pa.repeat(path, csv_batch.num_rows)
                            )

    chunks = _portions(
        spark,
        root,
        lambda member: member.file_size > 0
        and member.filename.lower().endswith(".csv"),
    )
    df = chunks.mapInArrow(read_members, spark_schema.add("archive_path", "string"))
    return df.withColumn("archive", without_extension(base_name("archive_path")))


def _portions(
    spark: SparkSession, root: str, is_wanted: Callable[[zipfile.ZipInfo], bool]
) -> DataFrame:
    """Return ``(archive_path, numbers)`` chunks of matching member indices, reading only the ZIP central directories."""

    def chunk_members(path: str) -> Iterator[tuple]:
        indices, chunk_bytes = [], 0
        with _open_archive(path) as archive:
            for index, member in enumerate(archive.filelist):
                if is_wanted(member):
                    if indices and chunk_bytes + member.file_size > PORTION_BYTES:
                        yield (indices,)
                        indices, chunk_bytes = [], 0
                    indices.append(index)
                    chunk_bytes += member.file_size
        if indices:
            yield (indices,)

    archives = scan_files(spark, root, "zip").selectExpr("path AS archive_path")
    chunks = map_arrays(
        archives,
        ["archive_path"],
        chunk_members,
        "numbers array<int>",
        ["archive_path"],
    )
    return chunks.repartition(
        get_shuffle_partitions(chunks), "archive_path", F.get("numbers", 0)
    )


def _read_member(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> bytes | None:
    try:
        return archive.read(member)
    except (zipfile.BadZipFile, zlib.error, lzma.LZMAError, EOFError, RuntimeError):
        return None


@contextmanager
def _open_archive(uri: str) -> Iterator[zipfile.ZipFile]:
    file_system, path = _resolve_uri(uri)
    with file_system.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        yield archive


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, percent-encoding it first since Hadoop does not."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
