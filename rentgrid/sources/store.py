"""Versioned table storage on any Hadoop-compatible file system.

Parquet folders cannot be overwritten while a plan still reads them, and an interrupted
overwrite leaves a half-written table. So every write goes to a fresh version folder and is
recorded in a small manifest only after Spark has committed it; readers take the newest
recorded version. A crash before the manifest row is written leaves the previous version in
force, which makes every replace safe to rerun.

A version may consist of several folders. An append then adds one and keeps the others, and
replacing some partitions keeps the folders of all other partitions: no row is written twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampNTZType

from rentgrid.session import job_folder

_MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("version", LongType()),
    StructField("path", StringType()),
    StructField("tag", StringType()),
    StructField("written_at", TimestampNTZType()),
    # Folders of a table that grew by parts; NULL if the whole version lies under ``path``.
    StructField("parts", ArrayType(StringType())),
])


@dataclass(frozen=True)
class Version:
    """One committed version of a table."""

    number: int
    path: str
    tag: str | None
    parts: tuple[str, ...] | None = None


class TableStore:
    """Named tables under one root folder, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or job_folder(spark, "tables")).rstrip("/")
        # Newest committed version per table as seen by this store; a store is short-lived
        # (one job), so its own writes are the only ones it needs to follow.
        self._latest: dict[str, Version | None] = {}
        # Folders written through this object, by table: the only ones it may ever remove.
        self._written: dict[str, list[str]] = {}

    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def manifest(self, name: str) -> DataFrame | None:
        """Committed versions of ``name`` (one row each), or None before the first write."""
        path = self._manifest_dir(name)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        if not hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
            return None
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(path)

    def latest(self, name: str) -> Version | None:
        """The newest committed version, or None."""
        if name not in self._latest:
            self._latest[name] = self.version(name)
        return self._latest[name]

    def version(self, name: str, number: int | None = None) -> Version | None:
        """A committed version by number (default: the newest), or None."""
        seen = self._latest.get(name)
        if seen is not None and seen.number == number:
            return seen
        manifest = self.manifest(name)
        if manifest is None:
            return None
        wanted = manifest if number is None else manifest.where(F.col("version") == number)
        row = wanted.orderBy(F.col("version").desc()).first()
        return Version(row["version"], row["path"], row["tag"], tuple(row["parts"]) if row["parts"] is not None else None) if row else None

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def read(self, name: str, number: int | None = None) -> DataFrame:
        """The newest version, or the one with the given number."""
        found = self.latest(name) if number is None else self.version(name, number)
        if found is None:
            raise LookupError(f"table {name!r} has no committed version {number or ''} under {self.root}")
        if found.parts is None:
            return self.spark.read.parquet(found.path)
        return self.spark.read.option("basePath", found.path).parquet(*found.parts).drop("_write")

    def tag(self, name: str) -> str | None:
        """The tag recorded with the newest version (for example the batches it includes)."""
        found = self.latest(name)
        return found.tag if found else None

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                tag: str | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back from storage."""
        found = self.latest(name)
        version = found.number + 1 if found else 1
        # A fresh folder per attempt: an interrupted attempt leaves an unrecorded orphan behind
        # instead of blocking the retry.
        path = f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.setdefault(name, []).append(path)
        return self._record(name, Version(version, path, tag))

    def _add_folder(self, name: str, df: DataFrame, partition_by: list[str]) -> str:
        folder = f"{self.root}/{name}/parts/_write={uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(folder)
        self._written.setdefault(name, []).append(folder)
        return folder

    def _grown(self, name: str, parts: Iterable[str], tag: str | None) -> DataFrame:
        found = self.latest(name)
        return self._record(name, Version(found.number + 1 if found else 1, f"{self.root}/{name}/parts", tag, tuple(parts)))

    def append(self, name: str, df: DataFrame, fresh: bool = False, tag: str | None = None) -> DataFrame:
        """Add rows as new files, leaving those of earlier appends as they are; ``fresh`` drops the earlier rows instead.

        Only for tables that grow by ``append`` alone.
        """
        found = None if fresh else self.latest(name)
        return self._grown(name, [*((found and found.parts) or ()), self._add_folder(name, df, [])], tag)

    def replace_partitions(self, name: str, df: DataFrame, column: str, values: Sequence | None = None,
                           tag: str | None = None, base: int | None = None) -> DataFrame:
        """Replace the partitions of ``column`` (a date) named in ``values``, or all of them, by the rows of ``df``.

        Partitions that get no rows disappear, all others keep the files they have in version ``base`` (default: the
        newest). Only for tables written by this method alone.
        """
        found, kept = self.latest(name) if base is None else self.version(name, base), []
        if values is not None:
            wanted = {f"{column}={v.isoformat() if v is not None else '__HIVE_DEFAULT_PARTITION__'}" for v in values}
            kept = [part for part in (found and found.parts) or () if part.rsplit("/", 1)[-1] not in wanted]
            listed = [v for v in values if v is not None]
            df = df.where(F.col(column).isin(listed) | (F.col(column).isNull() if None in values else F.lit(False)))
        folder = self._add_folder(name, df, [column])
        # One small value per partition reaches the driver.
        present = [f"{folder}/{f.getPath().getName()}" for f in self._list(folder) if f.isDirectory()]
        if not kept and not present:
            newest = self.latest(name)
            return self._record(name, Version(newest.number + 1 if newest else 1, self._empty(name, df), tag))
        return self._grown(name, [*kept, *present], tag)

    def _empty(self, name: str, df: DataFrame) -> str:
        folder = f"{self.root}/{name}/empty-{uuid.uuid4().hex[:12]}"
        df.limit(0).write.parquet(folder)
        return folder

    def _file_system(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _list(self, folder: str):
        files, path = self._file_system(folder)
        return files.listStatus(path)

    def forget_earlier(self, name: str) -> None:
        """Remove the files of all earlier versions that this object wrote itself."""
        found = self.latest(name)
        current = {found.path, *(found.parts or ())} if found else set()
        for folder in [own for own in self._written.get(name, []) if not any(part.startswith(own) for part in current)]:
            files, path = self._file_system(folder)
            files.delete(path, True)
            self._written[name].remove(folder)

    def _record(self, name: str, version: Version) -> DataFrame:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(name, version.number, version.path, version.tag, now, list(version.parts) if version.parts is not None else None)]
        # The manifest entry is a single row, written as a single small file.
        (self.spark.createDataFrame(row, _MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").json(self._manifest_dir(name)))
        self._latest[name] = version
        return self.read(name)
