"""A versioned table store on a shared file system.

Parquet cannot be updated in place, and overwriting a path that the same plan
reads deletes the input before it is read. Every write therefore goes to a new
version folder ``<root>/<table>/v<NNNNNN>``. A version is published by a marker
file of its own, ``<root>/<table>/_PUBLISHED_v<NNNNNN>``, written only after the data
is complete (and, where asked, after a key check passed), and the highest published version is
current. Publishing deletes and replaces nothing, so a table always has its latest
published version, whatever fails.

All file operations go through the Hadoop FileSystem of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MARKER = "_PUBLISHED_v"


class FileSystem:
    """The few Hadoop FileSystem calls the store needs."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def list_dirs(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isFile()]

    def plain_path(self, path: str) -> str:
        """The absolute path without scheme and host."""
        return self._fs.makeQualified(self._path(path)).toUri().getPath()

    def mark(self, path: str) -> None:
        """Create an empty file."""
        self._fs.create(self._path(path), True).close()

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


class TableStore:
    """Versioned Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)

    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_path(self, table: str, version: int) -> str:
        return f"{self._table_dir(table)}/v{version:06d}"

    def versions(self, table: str) -> list[int]:
        names = self.fs.list_dirs(self._table_dir(table))
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def published(self, table: str) -> list[int]:
        names = self.fs.list_files(self._table_dir(table))
        return sorted(int(n.removeprefix(MARKER)) for n in names if n.startswith(MARKER))

    def current_version(self, table: str) -> int | None:
        return max(self.published(table), default=None)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """The current (or a given) version of ``table``."""
        v = self.current_version(table) if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {table} has no published version")
        return self.spark.read.parquet(self.version_path(table, v))

    def write_version(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new, unpublished version and return its number."""
        existing = self.versions(table)
        version = (existing[-1] + 1) if existing else 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(table, version))
        return version

    def publish(self, table: str, version: int) -> None:
        self.fs.mark(f"{self._table_dir(table)}/{MARKER}{version:06d}")

    def write_and_publish(
        self,
        table: str,
        df: DataFrame,
        check: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: list[str] | None = None,
    ) -> tuple[int, DataFrame | None]:
        """Write a new version; publish it unless ``check`` (run on the written data) reports rows.

        Returns the version number and the check report (``None`` without a check).
        The report is read from the written version, so it reflects what was stored.
        """
        version = self.write_version(table, df, partition_by)
        report = None
        if check is not None:
            report = check(self.read(table, version))
            if report.limit(1).count() > 0:
                return version, report
        self.publish(table, version)
        return version, report

    def replace_parts(self, table: str, df: DataFrame, part: str) -> None:
        """Make the rows of ``df`` the whole content of those values of ``part`` that occur in it.

        They go to a folder of their own, ``<root>/<table>/load=<N>``. Rows that they replace stay in older folders, where
        :meth:`read_parts` passes them over.
        """
        load = max(self._loads(table), default=0) + 1
        df.write.mode("errorifexists").partitionBy(part).parquet(f"{self._table_dir(table)}/load={load}")
        self.publish(table, load)

    def _loads(self, table: str) -> list[int]:
        return [int(n.removeprefix("load=")) for n in self.fs.list_dirs(self._table_dir(table)) if n.startswith("load=")]

    def read_parts(self, table: str, part: str) -> DataFrame:
        """For each value of ``part`` the rows that replaced it last."""
        unfinished = set(self._loads(table)) - set(self.published(table))
        rows = self.spark.read.parquet(self._table_dir(table)).filter(~F.col("load").isin(list(unfinished)))
        last = rows.groupBy(part).agg(F.max("load").alias("load"))
        return rows.join(last, [part, "load"], "left_semi").drop("load")

    def drop(self, table: str) -> None:
        """Remove a table this store created (used for per-run staging tables)."""
        self.fs.delete(self._table_dir(table))
