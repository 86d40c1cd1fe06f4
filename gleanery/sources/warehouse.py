"""Job output storage: a directory of Parquet tables that supports safe retries and resumption.

Each write goes to a new version directory under its table and is committed by a marker file::

    <root>/<table>/00000007-full-<token>/          overwrites all earlier versions
    <root>/<table>/00000008-more-<token>-<batch>/  appends rows

As a result, a failed write leaves the table unchanged, a table can be rebuilt from its own data, and
replayed batches are detected. Nothing is deleted; use storage lifecycle rules to expire superseded versions.
Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gleanery.operators.relational import join_null_safe
from gleanery.session import resolve_hadoop_path, get_checkpoint_dir
from gleanery.sources.delimited import read_export, write_csv

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_finished.json"
_VERSION_PATTERN = re.compile(r"/([0-9]{8}-(?:full|more)-[^/,}]+)[,}]")


def log_metrics(subject: str, **metrics: object) -> None:
    """Log job metrics as a single line of JSON, prefixed with ``subject`` for easy searching."""
    log.info("%s %s", subject, json.dumps(metrics, default=str))


class Warehouse:
    """Versioned tables stored under ``root``, which defaults to a new directory in the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_checkpoint_dir(spark)}/run-{uuid.uuid4().hex}"
        )
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs, qualified_path = resolve_hadoop_path(spark, self.root)
        # Fully qualified root URI, for tasks that write files directly.
        self.uri: str = qualified_path.toString()

    def exists(self, name: str) -> bool:
        return any(
            self._is_finished(name, version)
            for version in reversed(self._versions(name))
        )

    def has_batch(self, name: str, batch: object) -> bool:
        """Return whether a write with the batch ID ``batch`` has been committed."""
        batch_versions = [
            version
            for version in self._versions(name)
            if version.split("-", 3)[3:] == [_label(batch)]
        ]
        return any(self._is_finished(name, version) for version in batch_versions)

    def folders(self, name: str) -> list[str]:
        """Return the directories of the current snapshot: the latest overwrite and all subsequent appends."""
        paths = []
        for version in reversed(self._versions(name)):
            if self._is_finished(name, version):
                paths.append(f"{self.root}/{name}/{version}")
                if version.split("-")[1] == "full":
                    break
        return paths[::-1]

    def note(self, name: str) -> dict:
        """Return the metadata of the latest commit."""
        paths = self.folders(name)
        if not paths:
            raise FileNotFoundError(f"No finished table {name!r} under {self.root}")
        stream = self._fs.open(self._path(f"{paths[-1]}/{_COMMIT_MARKER}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame:
        metadata = self.note(name)
        schema = StructType.fromJson(metadata["schema"])
        if "csv" in metadata:
            return read_export(
                self.spark, self.folders(name), schema, **metadata["csv"]
            )
        return self._scan(self.folders(name), schema)

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
        run: str | None = None,
    ) -> str:
        """Create or overwrite a table and return the path of the new version.

        ``cluster_by`` limits each file to a narrow range of those columns, which enables data skipping.
        Unlike hash partitioning, range partitioning also splits a large partition across many tasks.
        """
        if cluster_by:
            sort_cols = [*partition_by, *cluster_by]
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        writer = df.write.options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return self.publish(
            name, writer.parquet, note={"schema": df.schema.jsonValue(), "run": run}
        )

    def replace(self, name: str, df: DataFrame, **write_kwargs: object) -> DataFrame:
        """Overwrite a table with ``write`` and read it back, so that downstream steps do not recompute it."""
        return self._scan([self.write(name, df, **write_kwargs)], df.schema)

    def append(
        self,
        name: str,
        df: DataFrame,
        batch: object = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append rows, creating the table if needed, and return the full table. A committed ``batch`` is skipped."""
        write_fn = df.write.options(**(options or {})).parquet
        self.publish(
            name,
            write_fn,
            append=True,
            batch=batch,
            note={"schema": df.schema.jsonValue()},
        )
        return self._scan(self.folders(name), df.schema)

    def missing(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the unprocessed rows of ``df``: those whose keys are not yet in the table."""
        if not self.exists(name):
            return df
        return join_null_safe(
            df, self.read(name).select(*keys).distinct(), keys, "left_anti"
        )

    def stage(
        self,
        name: str,
        build_fn: Callable[[], DataFrame],
        cluster_by: Sequence[str] = (),
        rebuild: bool = False,
        run: str | None = None,
    ) -> DataFrame:
        """Reuse the committed table, which must match ``run`` if given; otherwise build and write it."""
        if (
            self.exists(name)
            and not rebuild
            and run in (None, self.note(name).get("run"))
        ):
            return self.read(name)
        return self.replace(name, build_fn(), cluster_by=cluster_by, run=run)

    def next_run(self, name: str) -> str:
        """Return a run ID for the table's next version. It is stable across retries until one of them commits."""
        return "".join(
            ["after:", *(path.rpartition("/")[2] for path in self.folders(name)[-1:])]
        )

    def export_csv(
        self,
        name: str,
        df: DataFrame,
        append: bool = False,
        batch: object = None,
        **options: object,
    ) -> None:
        """Publish ``df`` as CSV files, passing ``options`` to ``write_csv``."""
        note = {
            "schema": df.schema.jsonValue(),
            "csv": {key: options[key] for key in options.keys() - {"max_rows"}},
        }
        self.publish(
            name, lambda path: write_csv(df, path, **options), append, batch, note
        )

    def publish(
        self,
        name: str,
        write_fn: Callable[[str], None],
        append: bool = False,
        batch: object = None,
        note: Mapping[str, object] | None = None,
    ) -> str | None:
        """Write a new version with ``write_fn``, commit it and return its path. A committed ``batch`` is skipped."""
        if batch is not None and self.has_batch(name, batch):
            return None
        versions = self._versions(name)
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 1
        parts = [
            f"{next_version:08d}",
            "more" if append else "full",
            uuid.uuid4().hex[:8],
        ]
        if batch is not None:
            parts.append(_label(batch))
        path = f"{self.root}/{name}/{'-'.join(parts)}"
        write_fn(path)
        self._mark_finished(path, note or {})
        return path

    def _mark_finished(self, path: str, note: Mapping[str, object]) -> None:
        temp_path = self._path(f"{path}/{_COMMIT_MARKER}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(note).encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(f"{path}/{_COMMIT_MARKER}")):
            raise OSError(f"Could not mark {path} as finished")

    def _versions(self, name: str) -> list[str]:
        """Return all versions, oldest first, from a single listing. Callers check commit markers only as needed."""
        if not self._fs.exists(table_path := self._path(f"{self.root}/{name}")):
            return []
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(table_path))
        # Fetch the paths as one string to avoid several JVM round trips per version.
        return sorted(
            _VERSION_PATTERN.findall(apache.commons.lang3.ArrayUtils.toString(paths))
        )

    def _is_finished(self, name: str, version: str) -> bool:
        return self._fs.exists(
            self._path(f"{self.root}/{name}/{version}/{_COMMIT_MARKER}")
        )

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if df.columns == schema.names else df.select(*schema.names)


def _label(batch: object) -> str:
    return quote(str(batch), safe="").replace("%", "~")
