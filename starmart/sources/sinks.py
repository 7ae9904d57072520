"""Publishing tables: whole-table replacement without ever deleting data.

Each publication of a table writes a new version folder
``<root>/<table>/v=<utc-stamp>-<id>``. Spark's output committer writes
``_SUCCESS`` only after every task committed, so readers that take the newest
version holding ``_SUCCESS`` never see a half-written table: a failed build
leaves the previous version current. A version can also hold only the rows that
replace some of the version before it, which then has to be kept. Old versions stay
until an operator expires them; nothing here removes files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import key_of

MOST_AMENDMENTS = 8  # so many versions in a row may hold replaced rows only


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def new_version() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """A folder of published tables, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def publish(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                version: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it read back.

        Reading back cuts the lineage: later jobs start from the files, and a
        lost executor costs a file re-read, not a recomputation. A given
        ``version`` is written once; publishing it again (a replayed batch)
        returns the version already written. What a crashed attempt left behind
        stays as it is and is never read. Files are compressed with Zstandard:
        keys that differ only at their end, as in the daily stock table, then take
        a small part of the space.
        """
        version = version or new_version()
        first = path = f"{self.table_path(name)}/v={version}"
        attempt = 0
        while path_exists(self.spark, path) and not path_exists(self.spark, f"{path}/_SUCCESS"):
            attempt += 1
            path = f"{first}.{attempt}"
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            writer = df.write.mode("errorifexists").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return self.spark.read.parquet(path)

    def amend(self, name: str, columns: list[str], keys: DataFrame, rows: DataFrame) -> None:
        """Publish a version in which ``rows`` replace all rows that have one of ``keys``.

        The column ``key`` of ``keys`` holds :func:`key_of` the key ``columns``. Only
        keys and new rows are written, so the cost is that of the change; readers
        take the other rows from the version before. Now and then the
        whole table is written, so that few versions have to be read together.
        """
        base = self.versions(name)[-1]
        replaced = self._replaced(name, base)
        depth = replaced.schema["key"].metadata["depth"] + 1 if replaced is not None else 1
        if depth > MOST_AMENDMENTS:
            self.publish(name, without(self.read_version(name, base), columns, keys).unionByName(rows))
            return
        version = new_version()
        about = {"columns": columns, "base": base, "depth": depth}
        self.publish(f"{name}_replaced", keys.select(F.col("key").alias("key", metadata=about)), version=version)
        self.publish(name, rows, version=version)

    def _replaced(self, name: str, version: str) -> DataFrame | None:
        """The keys whose rows ``version`` replaces; None if it holds the whole table."""
        path = f"{self.table_path(name)}_replaced/v={version}"
        return self.spark.read.parquet(path) if path_exists(self.spark, f"{path}/_SUCCESS") else None

    def versions(self, name: str) -> list[str]:
        done = []
        for d in list_dirs(self.spark, self.table_path(name)):
            if d.startswith("v=") and path_exists(self.spark, f"{self.table_path(name)}/{d}/_SUCCESS"):
                done.append(d[2:])
        return done

    def read_version(self, name: str, version: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.table_path(name)}/v={version}")
        replaced = self._replaced(name, version)
        if replaced is None:
            return rows
        about = replaced.schema["key"].metadata
        return without(self.read_version(name, about["base"]), about["columns"], replaced).unionByName(rows)

    def read_before(self, name: str, version: str) -> DataFrame | None:
        """The newest completed version older than ``version`` (None if none)."""
        older = [v for v in self.versions(name) if v < version]
        if not older:
            return None
        return self.read_version(name, older[-1])

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.table_path(name)}/v={versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.read_version(name, versions[-1])

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None


def without(rows: DataFrame, columns: list[str], keys: DataFrame) -> DataFrame:
    """The rows whose key ``columns`` are not among ``keys``."""
    return rows.join(keys, key_of(*columns) == keys["key"], "left_anti")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register a lazily evaluated view (how staging is exposed to SQL users)."""
    df.createOrReplaceTempView(name)
    return df
