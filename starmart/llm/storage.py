"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs a reread instead of a recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
