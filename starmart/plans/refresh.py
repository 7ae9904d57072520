"""Bringing a stored warehouse up to date with newly landed pages.

The refresh compares the new lake with the lake that the stored marts were made
from. From the records that differ it works out which rows of each mart they can
reach and rebuilds those rows. Only they are written; the others stay in the version
that holds them. A mart none of whose rows changed keeps its version.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.keys import key_of
from starmart.operators import history as H
from starmart.operators import staging as S
from starmart.operators.dimensions import DEFAULT_CALENDAR, Calendar
from starmart.plans.batch import HISTORIES
from starmart.plans.warehouse import Warehouse
from starmart.session import apply_defaults, new_run_dir
from starmart.sources import pages as P
from starmart.sources.lake import lake_state, upsert
from starmart.sources.sinks import TableStore
from starmart.sources.tables import ENTITIES, ENTITY_KEYS, TableSet, raw_table_name

RUN_TIMES = {"flagged_at"}  # when a row was made, not what it says


def changed_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entity and key of the lake records whose payload is not the one they had."""
    record = ["entity", "record_key", F.xxhash64("raw_data").alias("_payload")]
    return new.select(*record).join(old.select(*record), ["entity", "record_key", "_payload"], "left_anti").drop("_payload")


def reached(rows: DataFrame, own: list[str], own_keys: DataFrame, through: dict[str, DataFrame]) -> DataFrame:
    """Keys of the mart rows that changed records can reach.

    These are the changed records' own keys, which may no longer be among
    ``rows``, and the keys of rows that point to a changed record in one of the
    columns ``through``.
    """
    hit = F.lit(False)
    for column, keys in through.items():
        rows = rows.join(keys.select(F.col("key").alias(f"_{column}")), F.col(column) == F.col(f"_{column}"), "left")
        hit = hit | F.col(f"_{column}").isNotNull()
    return rows.where(hit).select(key_of(*own).alias("key")).union(own_keys).distinct()


def row_changes(old: DataFrame, new: DataFrame) -> tuple[int, int]:
    """Rows of ``new`` beyond those equal in ``old``, and the reverse; repeats count."""
    columns = [c for c in new.columns if c not in RUN_TIMES]
    both = new.select(*columns, F.lit(1).alias("_n")).unionByName(old.select(*columns, F.lit(-1).alias("_n")))
    net = both.groupBy(*columns).agg(F.sum("_n").alias("_n"))
    added, removed = net.agg(F.sum(F.greatest("_n", F.lit(0))), F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return added or 0, removed or 0


def amend(store: TableStore, name: str, own: list[str], keys: DataFrame, rebuilt: DataFrame) -> tuple[str, int, int, int, int]:
    """Replace the rows of a stored mart that have one of ``keys`` by those of ``rebuilt``."""
    stored = store.read(name)
    new = store.publish(f"{name}_rebuilt", rebuilt.join(keys, key_of(*own) == keys["key"], "left_semi"))
    added, removed = row_changes(stored.join(keys, key_of(*own) == keys["key"], "left_semi"), new)
    before = stored.count()
    if added or removed:
        store.amend(name, own, keys, new)
    return name, before, before + added - removed, added, removed


def start_warehouse(tables: TableSet, store: TableStore, calendar: Calendar) -> None:
    """Build the marts of the extract logs, and keep the lake they were made from."""
    Warehouse(tables.spark, tables=tables, store=store, calendar=calendar).publish_marts()
    lake = reduce(DataFrame.unionByName, [P.lake_as_landed(e, lake_state(tables.raw(e), ENTITY_KEYS[e])) for e in ENTITIES])
    store.publish("lake", lake, ["entity"])
    mark_lake(store)


def mark_lake(store: TableStore) -> None:
    """Note that the stored marts are those of the newest lake."""
    store.publish("lake_of_marts", store.spark.createDataFrame([(store.versions("lake")[-1],)], "version string"))


def refresh_warehouse(spark: SparkSession, root: str, store: TableStore | None = None,
                      calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Land the pages and amend history and marts; one row per mart with what changed.

    A ``store`` without marts is filled from the extract logs first. Marts switch
    to a new version only when it is complete. The lake that they were made from is
    noted last, so a run that failed halfway is made up for by the next one; a
    second run on the same pages changes nothing.
    """
    apply_defaults(spark)
    tables = TableSet(spark, root)
    store = store or TableStore(spark, new_run_dir(spark, "refresh"))
    if not store.exists("lake_of_marts"):
        start_warehouse(tables, store, calendar)
    old = store.read_version("lake", store.read("lake_of_marts").first().version)
    landed = upsert(store.read("lake"), P.landed_records(tables["api_pages"]), ["entity", "record_key"])
    new = store.publish("lake", landed.select(*P.LANDED_COLUMNS), ["entity"])
    store.publish("extract_cursors", P.advance_cursors(
        store.read("extract_cursors") if store.exists("extract_cursors") else tables["extract_cursors"], tables["api_pages"]))

    changed = store.publish("changed_records", changed_records(old, new))
    blank = spark.createDataFrame([("",)], "key string")
    keys = {e: changed.where(F.col("entity") == e).select(F.col("record_key").alias("key")).union(blank).distinct() for e in ENTITIES}
    own_keys = {e: ids.select(key_of("key").alias("key")) for e, ids in keys.items()}

    w = Warehouse(spark, tables=tables.with_overrides({raw_table_name(e): P.lake_of(new, e) for e in ENTITIES}), persist=False,
                  calendar=calendar)
    w.stage_as_they_are()
    for entity, (key, columns) in HISTORIES.items():
        batch = w.staged(entity).join(keys[entity], F.col(key) == F.col("key"), "left_semi").where(F.col(key) != "")
        w.__dict__[f"snap_{entity}"] = store.publish(f"snap_{entity}", H.scd2_apply(store.read(f"snap_{entity}"), batch, key, columns))

    orders = w.stg_orders.select("order_id", "customer_id", "store_id", "employee_id")
    lines = w.stg_order_items.select("order_item_id", "order_id", "product_id").join(orders, "order_id", "left")
    payments = w.stg_payments.select("payment_id", "order_id", "payment_method_id").join(orders.select("order_id", "store_id"), "order_id", "left")
    pair = ["product_id", "store_id"]
    before = S.stg_inventory_movements(P.lake_of(old, "inventory_movements"), current=False)
    moved = (before.select("movement_id", *pair).union(w.stg_inventory_movements.select("movement_id", *pair))
             .join(own_keys["inventory_movements"], key_of("movement_id") == F.col("key"), "left_semi").select(key_of(*pair).alias("key")))

    def pointing(**columns: str) -> dict[str, DataFrame]:
        return {column: keys[entity] for column, entity in columns.items()}

    of_order = pointing(customer_id="customers", store_id="stores")
    own = {"dim_customer": ["customer_id"], "dim_product": ["product_id"], "dim_store": ["store_id"], "dim_employee": ["employee_id"],
           "dim_payment_method": ["payment_method_id"], "fct_sales": ["order_item_id"], "fct_payments": ["payment_id"],
           "flagged_payments": ["payment_id"], "fct_inventory_daily": pair, "fct_order_lifecycle": ["order_id"]}
    touched = {
        "dim_customer": own_keys["customers"], "dim_product": own_keys["products"], "dim_store": own_keys["stores"],
        "dim_employee": own_keys["employees"], "dim_payment_method": own_keys["payment_methods"], "flagged_payments": own_keys["payments"],
        "fct_sales": reached(lines, own["fct_sales"], own_keys["order_items"],
                             pointing(order_id="orders", product_id="products", employee_id="employees") | of_order),
        "fct_payments": reached(payments, own["fct_payments"], own_keys["payments"],
                                pointing(order_id="orders", payment_method_id="payment_methods", store_id="stores")),
        "fct_order_lifecycle": reached(orders, own["fct_order_lifecycle"], own_keys["orders"], of_order),
        "fct_inventory_daily": reached(w.stg_inventory_movements, pair, moved, pointing(product_id="products", store_id="stores")),
    }
    # Facts are rebuilt from only the staged records of the keys they need.
    parts = {"fct_sales": "order_items", "fct_payments": "payments", "fct_order_lifecycle": "orders", "fct_inventory_daily": "inventory_movements"}

    def refresh(name: str) -> tuple[str, int, int, int, int]:
        if name not in own:  # the calendar depends on no entity
            count = store.read(name).count()
            return name, count, count, 0, 0
        found = store.publish(f"{name}_keys", touched[name])
        source = w
        if name in parts:
            entity = parts[name]
            source = Warehouse(spark, tables=w.tables, persist=False, calendar=calendar)
            needed = w.staged(entity).join(found, key_of(*own[name]) == found["key"], "left_semi")
            source.__dict__.update({"_staged": {**w.__dict__["_staged"], (entity, True): needed},
                                    **{f"snap_{e}": w.__dict__[f"snap_{e}"] for e in HISTORIES}})
        return amend(store, name, own[name], found, getattr(source, name))

    with ThreadPoolExecutor(max_workers=4) as pool:
        report = list(pool.map(refresh, Warehouse.MARTS))
    mark_lake(store)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint")
