"""Type-2 history (slowly changing dimensions) of customers and products.

A version of a record opens when a strictly newer ``updated_at`` arrives for
its key, even if no attribute changed; it is closed (``valid_to``) at the time
the next version opens. Versions of one key meet end to start.

Three forms produce the same history where the inputs agree:

* :func:`snapshot_history`  - replay a whole extract log in arrival order
* :func:`scd2_apply`        - advance an existing history by one batch
* :func:`scd2_from_log`     - backfill one version per distinct update time
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.lake import latest_per_key

CUSTOMER_HISTORY_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "segment", "tier",
    "address", "city", "state", "is_deleted", "effective_from", "registered_at",
    "created_at", "updated_at", "valid_from", "valid_to",
]
PRODUCT_HISTORY_COLUMNS = [
    "product_id", "sku", "product_name", "category", "sub_category", "brand", "supplier",
    "cost_price", "selling_price", "is_deleted", "effective_from", "created_at",
    "updated_at", "valid_from", "valid_to",
]


def per_key(key: str) -> Window:
    """Window partitioned by a record key, led by a 64-bit hash of it.

    Record keys share long text prefixes, which defeats the sorter's 8-byte
    key prefix; the hash restores it. All history windows use this same
    specification, so they share one shuffle.
    """
    return Window.partitionBy(F.col("_key_hash"), F.col(key))


def with_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add the ``_key_hash`` column that :func:`per_key` windows partition by."""
    return df if "_key_hash" in df.columns else df.withColumn("_key_hash", F.xxhash64(key))


def _close_chain(versions: DataFrame, key: str, updated_at: str) -> DataFrame:
    """``valid_from`` = update time; ``valid_to`` = the next version's start."""
    w = per_key(key).orderBy(F.col(updated_at))
    return (with_key_hash(versions, key).withColumn("valid_from", F.col(updated_at))
            .withColumn("valid_to", F.lead(updated_at).over(w)))


def snapshot_history(staged_log: DataFrame, key: str, columns: list[str],
                     updated_at: str = "updated_at", arrival: str = "_extracted_at") -> DataFrame:
    """History from a whole staged extract log, taken in arrival order.

    A row opens a version when its ``updated_at`` is strictly later than that
    of every earlier row of its key; replays, equal times and older records
    served again open nothing. Rows without ``updated_at`` are ignored. Both
    windows partition by the record key, so the log is shuffled once.
    """
    rows = with_key_hash(staged_log.where(F.col(updated_at).isNotNull()), key)
    before = (per_key(key).orderBy(F.col(arrival), F.col(updated_at))
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_seen_max", F.max(updated_at).over(before))
    opened = rows.where(F.col("_seen_max").isNull() | (F.col(updated_at) > F.col("_seen_max")))
    return _close_chain(opened.drop("_seen_max"), key, updated_at).select(*columns)


def scd2_apply(history: DataFrame, batch: DataFrame, key: str, columns: list[str],
               updated_at: str = "updated_at") -> DataFrame:
    """Advance ``history`` by one batch of current records (one row per key).

    * key not in history: open a version at the batch's ``updated_at``;
    * open version strictly older than the batch: close it at the batch's
      time and open a version with the batch's values;
    * equal, older or missing ``updated_at``, and keys absent from the batch:
      nothing changes. Closed versions are kept as they are.

    Applying the same batch twice gives the same history.
    """
    batch = batch.where(F.col(updated_at).isNotNull())
    is_open = F.col("valid_to").isNull()
    closed = history.where(~is_open)
    open_rows = history.where(is_open)

    incoming = batch.select(F.col(key), F.col(updated_at).alias("_incoming_at"))
    reclosed = (open_rows.join(incoming, on=key, how="left")
                .withColumn("valid_to",
                            F.when(F.col("_incoming_at") > F.col(updated_at),
                                   F.col("_incoming_at")))
                .select(*columns))
    current_at = open_rows.select(F.col(key), F.col(updated_at).alias("_open_at"))
    opened = (batch.join(current_at, on=key, how="left")
              .where(F.col("_open_at").isNull() | (F.col(updated_at) > F.col("_open_at")))
              .withColumn("valid_from", F.col(updated_at))
              .withColumn("valid_to", F.lit(None).cast("timestamp"))
              .select(*columns))
    return closed.select(*columns).unionByName(reclosed).unionByName(opened)


def scd2_from_log(staged_log: DataFrame, key: str, columns: list[str],
                  updated_at: str = "updated_at", arrival: str = "_extracted_at") -> DataFrame:
    """One version per key and distinct ``updated_at``, in one pass.

    Each version carries the values of the last-arrived row with that time.
    ``valid_to`` is the next later update time of the key. Arrival order plays
    no other part, so an older record served again reopens nothing.
    """
    rows = staged_log.where(F.col(updated_at).isNotNull())
    versions = latest_per_key(rows, [key, updated_at], arrival)
    return _close_chain(versions, key, updated_at).select(*columns)


def snap_customers(staged_log: DataFrame) -> DataFrame:
    """Customer history from every staged customer row."""
    return snapshot_history(staged_log, "customer_id", CUSTOMER_HISTORY_COLUMNS)


def snap_products(staged_log: DataFrame) -> DataFrame:
    """Product history from every staged product row."""
    return snapshot_history(staged_log, "product_id", PRODUCT_HISTORY_COLUMNS)


def scd2_apply_changes(history: DataFrame, changes: DataFrame, key: str, columns: list[str],
                       order: list[str], updated_at: str = "updated_at") -> DataFrame:
    """Advance ``history`` by several rows per key, taken in ``order``.

    Equivalent to calling :func:`scd2_apply` once per row in that order: a
    row opens a version when its ``updated_at`` is later than the open
    version's and than every earlier row's. Used to apply a micro-batch that
    spans several daily runs in one set-based step.
    """
    changes = changes.where(F.col(updated_at).isNotNull())
    is_open = F.col("valid_to").isNull()
    closed = history.where(~is_open).select(*columns)
    open_rows = history.where(is_open)
    seeds = open_rows.select(F.col(key), F.col(updated_at).alias("_t"), F.lit(0).alias("_is_change"),
                             *[F.lit(None).alias(f"_o{i}") for i, _ in enumerate(order)])
    rows = changes.select(F.col(key), F.col(updated_at).alias("_t"), F.lit(1).alias("_is_change"),
                          *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in changes.columns if c != key])
    seq = with_key_hash(rows.unionByName(seeds, allowMissingColumns=True), key)
    before = (per_key(key)
              .orderBy("_is_change", *[f"_o{i}" for i, _ in enumerate(order)], "_t")
              .rowsBetween(Window.unboundedPreceding, -1))
    opened = (seq.withColumn("_seen_max", F.max("_t").over(before))
              .where((F.col("_is_change") == 1)
                     & (F.col("_seen_max").isNull() | (F.col("_t") > F.col("_seen_max"))))
              .withColumn("valid_from", F.col(updated_at))
              .withColumn("valid_to", F.lit(None).cast("timestamp"))
              .select(*columns))
    chained = _close_chain(open_rows.select(*columns).unionByName(opened), key, "valid_from")
    return closed.unionByName(chained.select(*columns))


def daily_runs_history(staged_log: DataFrame, key: str, columns: list[str],
                       history: DataFrame | None = None, arrival: str = "_extracted_at") -> DataFrame:
    """History as daily runs build it: per extraction date, the last-pulled
    row of each key is applied once, dates in ascending order."""
    dated = staged_log.withColumn("_run_date", F.to_date(arrival))
    per_run = latest_per_key(dated, [key, "_run_date"], arrival)
    if history is None:
        history = per_run.select(*[F.col(c) for c in columns if c not in ("valid_from", "valid_to")],
                                 F.lit(None).cast("timestamp").alias("valid_from"),
                                 F.lit(None).cast("timestamp").alias("valid_to")).limit(0)
    return scd2_apply_changes(history, per_run, key, columns, ["_run_date", arrival])
