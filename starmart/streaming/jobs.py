"""Structured Streaming jobs: landing pages, keeping history, late milestones.

State lives in published table versions named by micro-batch id, and a batch
reads only versions older than itself. A batch replayed
after a crash therefore rewrites (or finds) its own version from the same
input, and the stream's checkpoint records which input was consumed, so a
restart resumes without loss or duplicates. ``trigger(availableNow=True)``
processes what is there and stops, as a scheduled run would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import history as H
from starmart.operators import staging as S
from starmart.plans.warehouse import Warehouse
from starmart.session import new_run_dir
from starmart.sources import pages as P
from starmart.sources.lake import lake_state
from starmart.sources.merged import BucketedTable, MergedTable
from starmart.sources.sinks import TableStore
from starmart.sources.tables import ENTITIES, ENTITY_KEYS, TableSet, raw_table_name

# Landed records beat those of the extract logs, whose rows have no page.
LANDED_ORDER = ["_landed", "_extracted_at", "_page_id", "_position"]
COMPACT_AFTER = 20  # batches


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def landed_with_order(pages: DataFrame) -> DataFrame:
    """Last-served record per entity and key of some pages, keeping the
    (fetch time, page, position) that decides between batches."""
    keyed = P.assign_record_keys(P.ingest_pages(pages))
    order = F.struct("fetched_at", "page_id", "position")
    best = keyed.groupBy("entity", "record_key").agg(
        F.max_by(F.struct("record", "fetched_at", "page_id", "position"), order).alias("_w"))
    updated = F.try_variant_get(F.parse_json(F.col("_w.record")), "$.updatedAt", "string")
    return best.select("entity", "record_key", F.col("_w.record").alias("raw_data"),
                       updated.try_cast("timestamp").alias("updated_at"),
                       F.col("_w.fetched_at").alias("_extracted_at"),
                       F.lit(True).alias("_landed"), F.col("_w.page_id").alias("_page_id"),
                       F.col("_w.position").alias("_position"))


def _read_stream(spark: SparkSession, root: str, name: str, max_files: int | None):
    static = TableSet(spark, root)[name]
    reader = spark.readStream.schema(static.schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A pattern that fits just this dataset takes one file as well as a folder
    # of part files; files added to the folder later are read on the next run.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_upsert(spark: SparkSession, root: str, state_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Land API pages as a stream; the final lake state of every entity.

    Each micro-batch adds its landed records to the lake, which is merged on
    reading and compacted every ``COMPACT_AFTER`` batches, and then advances the
    cursors. Pass the same ``state_dir`` to resume.
    """
    tables = TableSet(spark, root)
    state_dir = state_dir or new_run_dir(spark, "stream_upsert")
    store = TableStore(spark, f"{state_dir}/tables")
    logs = reduce(DataFrame.unionByName,
                  [P.lake_as_landed(e, lake_state(tables.raw(e), ENTITY_KEYS[e])) for e in ENTITIES])
    lake = MergedTable(store, "lake", ["entity", "record_key"], LANDED_ORDER,
                       start=logs.withColumn("_landed", F.lit(False)), partition_by=["entity"])

    def land(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        lake.write(landed_with_order(batch), version)
        cursors = store.read_before("extract_cursors", version)
        cursors = tables["extract_cursors"] if cursors is None else cursors
        store.publish("extract_cursors", P.advance_cursors(cursors, batch), version=version)
        lake.compact(COMPACT_AFTER)

    _run(_read_stream(spark, root, "api_pages", max_files), land, f"{state_dir}/checkpoint")
    return lake.read().select(*P.LANDED_COLUMNS)


def _history_stream(spark: SparkSession, root: str, entity: str, store: TableStore,
                    checkpoint: str, max_files: int | None) -> DataFrame:
    key, columns = {"customers": ("customer_id", H.CUSTOMER_HISTORY_COLUMNS),
                    "products": ("product_id", H.PRODUCT_HISTORY_COLUMNS)}[entity]
    history = BucketedTable(store, f"history_{entity}", key)

    def advance(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        staged = S.STAGERS[entity](batch, current=False)
        previous = history.read(history.touched_by(staged), before=version)
        history.replace(H.daily_runs_history(staged, key, columns, previous), version)

    _run(_read_stream(spark, root, raw_table_name(entity), max_files), advance, checkpoint)
    held = history.read()
    if held is None:  # the log is empty
        held = H.daily_runs_history(S.STAGERS[entity](TableSet(spark, root).raw(entity), current=False), key, columns, None)
    return held.select(*columns)


def stream_scd2(spark: SparkSession, root: str, state_dir: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Customer history kept from the customer log read as a stream (and
    product history from the product log); returns customer history.

    Within a micro-batch each extraction date is applied in order, so the
    history does not depend on how the input was cut into batches. A batch
    rewrites only the history's buckets that hold its records.
    """
    state_dir = state_dir or new_run_dir(spark, "stream_scd2")
    store = TableStore(spark, f"{state_dir}/tables")
    customers = _history_stream(spark, root, "customers", store, f"{state_dir}/checkpoint_customers",
                                max_files)
    _history_stream(spark, root, "products", store, f"{state_dir}/checkpoint_products", max_files)
    return customers


def refresh_lifecycle(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Amend the order lifecycle for orders changed in newly landed pages.

    The fact that ``store`` holds is amended; only without one it is built
    first. Changed orders, and those whose customer was unknown, are rebuilt
    from their new lake rows. The others keep their row with ``customer_sk``
    moved to the customer's current version. Nothing is filtered by lateness, so
    any late milestone lands. The order cursor advances only after the amended
    table is written.
    """
    tables = TableSet(spark, root)
    pages = tables["api_pages"]
    store = store or TableStore(spark, new_run_dir(spark, "lifecycle"))
    earlier = Warehouse(spark, tables=tables, store=store, persist={"fct_order_lifecycle"})
    fact = store.read("fct_order_lifecycle") if store.exists("fct_order_lifecycle") else earlier.fct_order_lifecycle

    landed = P.landed_records(pages).where(F.col("entity") == "orders").select(F.col("record_key").alias("order_id"))
    touched = landed.union(fact.where("customer_sk is null").select("order_id")).distinct()
    logs = {"orders": tables.raw("orders").join(touched, "order_id", "left_semi"), "customers": tables.raw("customers")}
    lake = P.land_pages({e: lake_state(log, ENTITY_KEYS[e]) for e, log in logs.items()}, pages)
    after = Warehouse(spark, tables=tables.with_overrides({raw_table_name(e): P.lake_of(lake, e) for e in logs}), persist=False)
    rebuilt = after.fct_order_lifecycle

    known = earlier.dim_customer.select("customer_sk", "customer_id").union(after.dim_customer.select("customer_sk", "customer_id"))
    current = after.dim_customer.where("is_current").select("customer_id", F.col("customer_sk").alias("_current"))
    moved = known.distinct().join(current, "customer_id", "left").select("customer_sk", "_current")
    kept = (fact.join(touched, "order_id", "left_anti").join(moved, "customer_sk", "left")
            .withColumn("customer_sk", F.col("_current")))
    written = store.publish("fct_order_lifecycle", kept.select(*rebuilt.columns).unionByName(rebuilt))
    order_cursor = P.advance_cursors(tables["extract_cursors"].where(F.col("entity_name") == "orders"),
                                     pages.where(F.col("entity") == "orders"))
    store.publish("order_cursor", order_cursor)
    return written
