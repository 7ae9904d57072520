"""Lake tables: extract logs reduced to state, incremental scans and upserts.

An extract log holds one row per record per pull. The lake state of a log is,
per record key, the row pulled last (greatest ``_extracted_at``), whatever its
``updated_at``: a stale record served again still wins, as in the extractor.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAKE_COLUMNS = ["raw_data", "updated_at", "_extracted_at"]


def latest_per_key(df: DataFrame, keys: list[str] | str, order_by: list[str] | str) -> DataFrame:
    """Per key, the row with the greatest ``order_by`` value.

    Planned as a hash aggregate with ``max_by`` so rows are reduced map-side
    before the shuffle: a hot key costs one row per task, not all its rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    others = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by]) if len(order_by) > 1 else F.col(order_by[0])
    # The kept row is a struct, so Spark aggregates by sorting on the grouping
    # columns. Record keys share long prefixes ("ORD-0000..."), which defeats
    # the sorter's 8-byte key prefix; a 64-bit hash of the key grouped first
    # restores it without changing the groups.
    picked = (df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def lake_state(log: DataFrame, key: str) -> DataFrame:
    """Reduce an extract log to its current lake table (last pull per key)."""
    return latest_per_key(log, key, "_extracted_at").select(key, *LAKE_COLUMNS)


def upsert(target: DataFrame, batch: DataFrame, key: str | list[str],
           version_col: str | None = None) -> DataFrame:
    """Insert or replace rows of ``target`` by key with the rows of ``batch``.

    By default the batch always wins (even with an older record); keys only
    in the target stay; nothing is deleted. With ``version_col`` a batch row
    replaces a target row only when its version is not older. Applying the
    same batch again gives the same result. The batch holds one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if version_col is not None:
        current = target.select(*keys, F.col(version_col).alias("_current_version"))
        batch = (batch.join(current, on=keys, how="left")
                 .where(F.col("_current_version").isNull() | F.col(version_col).isNull()
                        | (F.col(version_col) >= F.col("_current_version")))
                 .drop("_current_version"))
    kept = target.join(batch.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def incremental_scan(df: DataFrame, since, column: str = "updated_at") -> DataFrame:
    """Rows changed after a cursor, plus rows with no cursor value.

    ``since`` is a timestamp (or a Column); equal times are excluded. The
    predicate is a plain comparison so Parquet row groups are pruned.
    """
    bound: Column = since if isinstance(since, Column) else F.lit(since)
    return df.where((F.col(column) > bound) | F.col(column).isNull())


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
