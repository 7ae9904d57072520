"""Keyed tables of which a write touches only what it changes.

In a merged table each write adds a batch of changed rows and costs as much as the batch, not as
the table. Readers keep one row per key. Compaction, which runs separately, writes
the merged rows as a new base, after which older batches are no longer read. A
bucketed table is rewritten bucket by bucket instead, for state that a write has to read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.lake import latest_per_key
from starmart.sources.sinks import TableStore, list_dirs


class MergedTable:
    """The table ``name`` of a store, with one row for each value of ``keys``.

    Of rows with one key, the one with the greatest ``order`` columns is read,
    then that of the latest batch. ``start`` are rows from before the first batch.
    Batches may bring new columns; other rows hold null there.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str], order: list[str] = (),
                 start: DataFrame | None = None, partition_by: list[str] | None = None):
        self.store, self.name, self.keys, self.order = store, name, keys, list(order)
        self.start, self.partition_by = start, partition_by

    def write(self, batch: DataFrame, version: str | None = None) -> DataFrame:
        """Add changed rows (one per key) and return them read back; a given version is written once."""
        return self.store.publish(f"{self.name}_changes", batch, self.partition_by, version)

    def batches(self, until: str | None = None) -> tuple[str | None, list[str]]:
        """The newest base and the batches after it, none of them later than ``until``."""
        bases, changes = ([v for v in self.store.versions(f"{self.name}_{kind}") if until is None or v.partition(".")[0] <= until]
                          for kind in ("base", "changes"))
        base = bases[-1] if bases else None
        return base, [v for v in changes if base is None or v > base]

    def read(self, until: str | None = None) -> DataFrame | None:
        """The merged rows, as of the batch ``until`` if given; None if there never were any."""
        base, changes = self.batches(until)
        first = self.start if base is None else self.store.read_version(f"{self.name}_base", base)
        parts = [] if first is None else [first.withColumn("_batch", F.lit(""))]
        parts += [self.store.read_version(f"{self.name}_changes", v).withColumn("_batch", F.lit(v)) for v in changes]
        if not parts:
            return None
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        return latest_per_key(rows, self.keys, [*self.order, "_batch"]).drop("_batch")

    def compact(self, least: int = 1) -> None:
        """Write a new base if at least ``least`` batches came since the last one."""
        changes = self.batches()[1]
        if len(changes) >= max(least, 1):
            self.store.publish(f"{self.name}_base", self.read(changes[-1]), self.partition_by, changes[-1])


class BucketedTable:
    """A table cut into buckets by a hash of ``key``, of which a write replaces only some.

    Each version holds the buckets written with it; the others stay in the
    version that wrote them last. A bucket never becomes empty.
    """

    def __init__(self, store: TableStore, name: str, key: str, buckets: int = 64):
        self.store, self.name, self.key, self.buckets = store, name, key, buckets

    def touched_by(self, rows: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self._bucket()).distinct().collect())

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("_bucket")

    def places(self, before: str | None = None) -> dict[int, str]:
        """Where the newest files of each bucket lie, in versions older than ``before``."""
        found = {}
        for version in reversed(self.store.versions(self.name)):
            if len(found) == self.buckets:
                break
            if before is None or version < before:
                path = f"{self.store.table_path(self.name)}/v={version}"
                for folder in list_dirs(self.store.spark, path):
                    found.setdefault(int(folder.removeprefix("_bucket=")), f"{path}/{folder}")
        return found

    def read(self, buckets: list[int] | None = None, before: str | None = None) -> DataFrame | None:
        """The rows of some buckets (default: all); None if these have none."""
        paths = [p for b, p in self.places(before).items() if buckets is None or b in buckets]
        return self.store.spark.read.parquet(*paths) if paths else None

    def replace(self, rows: DataFrame, version: str) -> None:
        """Write ``rows`` as the new content of all buckets that they belong to."""
        self.store.publish(self.name, rows.withColumn("_bucket", self._bucket()).repartition("_bucket"), ["_bucket"], version)
