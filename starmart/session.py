"""Spark session defaults and the shared work folder.

All jobs assume UTC session time and ANSI mode so that casts of bad values
fail loudly instead of silently turning into NULL.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at runtime
# (broadcast conversion from measured sizes, skew splitting for hot keys such
# as a walk-in customer or a carrier-bag product).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def build_session(master: str = "local[*]", app_name: str = "starmart",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the warehouse defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change after start-up
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system the operator configured.
    When it is unset (a local test session) a fresh private temporary folder
    is created and registered, so nothing is ever written to a path that was
    not set up for this purpose.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        current = tempfile.mkdtemp(prefix="starmart-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    try:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
    except Exception:
        pass
    return current.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")
