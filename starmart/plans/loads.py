"""Incremental loads from the lake into a warehouse copy, with saved cursors.

A load copies the lake rows updated after the entity's load cursor, and those
without an update time on every run. The cursor is saved after the data, so a
stopped run copies rows twice at worst, which changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir
from starmart.sources import lake as L
from starmart.sources import pages as P
from starmart.sources.merged import MergedTable
from starmart.sources.sinks import TableStore
from starmart.sources.tables import ENTITIES, ENTITY_KEYS, TableSet


class LoadError(RuntimeError):
    """One or more entities failed to load; the others were loaded."""


def every_entity(load: Callable[[str], DataFrame], entities: list[str]) -> DataFrame:
    """Load all entities, a few at a time, and stack the results; fail afterwards if any failed."""
    def attempt(entity):
        try:
            return load(entity)
        except Exception as error:  # the other entities are still loaded
            return f"{entity}: {error}"

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(attempt, entities))
    failures = [r for r in results if isinstance(r, str)]
    if failures:
        raise LoadError("; ".join(failures))
    return reduce(DataFrame.unionByName, results)


def warehouse_copy(warehouse: TableStore, entity: str) -> MergedTable:
    """The warehouse's table of an entity, one row per record key."""
    return MergedTable(warehouse, entity, [ENTITY_KEYS[entity]])


def saved_cursor(warehouse: TableStore, entity: str) -> dt.datetime | None:
    """The load cursor after the entity's last completed load."""
    name = f"{entity}_cursor"
    return warehouse.read(name).agg(F.max("load_cursor")).first()[0] if warehouse.exists(name) else None


def replicate(lakes: dict[str, DataFrame], cursors: dict, warehouse: TableStore) -> DataFrame:
    """Load each entity's changed lake rows and save its cursor; returns the rows copied.

    ``cursors`` hold where the first load of an entity starts (without one, it
    copies all rows). Later loads start from the saved cursor.
    """
    def load(entity: str) -> DataFrame:
        since = saved_cursor(warehouse, entity) or cursors.get(entity)
        changed = lakes[entity] if since is None else L.incremental_scan(lakes[entity], since)
        copied = warehouse_copy(warehouse, entity).write(changed)
        cursor = F.greatest(F.max("updated_at"), F.lit(since or L.EPOCH).cast("timestamp"))
        warehouse.publish(f"{entity}_cursor", copied.agg(cursor.alias("load_cursor")))
        return P.lake_as_landed(entity, copied)

    return every_entity(load, list(lakes))


def replicate_to_warehouse(spark: SparkSession, root: str, warehouse: TableStore | None = None) -> DataFrame:
    """Copy each entity's lake rows changed since its extraction cursor, or since the last load into ``warehouse``."""
    tables = TableSet(spark, root)
    cursors = {r.entity_name: r.last_updated for r in tables["extract_cursors"].collect()}
    lakes = {e: L.lake_state(tables.raw(e), ENTITY_KEYS[e]) for e in ENTITIES}
    return replicate(lakes, cursors, warehouse or TableStore(spark, new_run_dir(spark, "replica")))


def replay_loads(log: DataFrame, entity: str, warehouse: TableStore, days_per_step: int | None = None) -> DataFrame:
    """Load every extraction date of an entity's log in order, as the daily runs would have.

    Returns entity, run_date, rows_loaded, load_cursor and rows_behind (lake keys
    that the copy lacks or holds with other data after the run, because their
    update time lies before the cursor). Dates are applied in steps of
    ``days_per_step`` (default: all at once). Each step writes its rows, then its
    cursors; a later call goes on after the last date with a cursor.
    """
    spark, key, name = log.sparkSession, ENTITY_KEYS[entity], f"{entity}_cursor"
    copy = warehouse_copy(warehouse, entity)
    done = [v.partition(".")[0] for v in warehouse.versions(name)[-1:]]
    runs = warehouse.read(name) if done else None
    log = log.withColumn("run_date", F.to_date("_extracted_at"))
    after = F.to_date(F.lit(done[0] if done else "00010101"), "yyyyMMdd")
    # The cursor after a date is the latest update time of any row that a run saw, as all later ones were copied.
    seen = (log.where(F.col("run_date") > after).groupBy(key, "run_date")
            .agg(F.max_by("updated_at", "_extracted_at").alias("updated_at"))
            .groupBy("run_date").agg(F.unix_micros(F.max("updated_at")).alias("top")).orderBy("run_date").collect())
    cursor = runs.agg(F.unix_micros(F.max("load_cursor"))).first()[0] if done else 0
    cursors = []
    for date, top in seen:
        cursors.append((date, cursor, cursor := max(cursor, top or 0)))
    size = days_per_step or len(cursors) or 1
    for first in range(0, len(cursors), size):
        span = cursors[first:first + size]
        version = span[-1][0].strftime("%Y%m%d")
        steps = F.broadcast(spark.createDataFrame(span, "run_date date, before long, after long"))  # a row per date
        pulled = L.latest_per_key(log.where(F.col("run_date").between(span[0][0], span[-1][0])), [key, "run_date"], "_extracted_at")
        late = F.col("updated_at").isNotNull() & (F.unix_micros("updated_at") <= F.col("before"))
        versions = pulled.join(steps, "run_date").withColumn("loaded", ~late)
        held = copy.read(done[0]) if done else None
        earlier = L.latest_per_key(log.where(F.col("run_date") < span[0][0]), key, "_extracted_at")
        copy.write(L.latest_per_key(versions.where("loaded").select(key, *L.LAKE_COLUMNS, "run_date"), key, "run_date")
                   .drop("run_date"), version)
        new = run_counts(entity, versions, earlier, held, steps)
        runs = warehouse.publish(name, new if runs is None else runs.unionByName(new), version=version)
        done = [version]
    return runs if runs is not None else spark.createDataFrame([], RUN_COLUMNS)


RUN_COLUMNS = "entity string, run_date date, rows_loaded bigint, load_cursor timestamp, rows_behind bigint"


def run_counts(entity: str, versions: DataFrame, earlier: DataFrame, held: DataFrame | None, steps: DataFrame) -> DataFrame:
    """What each run of ``steps`` copied and left behind.

    ``versions`` are the lake rows that the runs found new, with whether they
    were ``loaded``; ``earlier`` is the lake before them and ``held`` the copy then.
    A lake row counts from its date until the key's next one.
    """
    key = ENTITY_KEYS[entity]
    digest = F.md5(F.encode("raw_data", "utf-8"))
    columns = [key, "run_date", F.col("updated_at").isNull().alias("timeless"), digest.alias("lake")]
    new = versions.select(*columns, F.when(F.col("loaded"), digest).alias("copy"), "loaded")
    old = earlier.withColumn("run_date", F.lit(None).cast("date")).select(*columns)
    if held is None:
        old = old.withColumn("copy", F.lit(None).cast("string"))
    else:
        old = old.join(held.select(key, digest.alias("copy")), key, "left")
    order = Window.partitionBy(key).orderBy("run_date")  # rows from before the runs come first
    rows = (new.unionByName(old.withColumn("loaded", F.lit(False)))
            .withColumn("until", F.lead("run_date").over(order))
            .withColumn("held", F.last("copy", ignorenulls=True).over(order)))
    behind = (~F.col("held").eqNullSafe(F.col("lake"))).cast("long")
    timeless = F.col("timeless").cast("long")
    changes = F.array(
        F.struct("run_date", (F.col("loaded") & ~F.col("timeless")).cast("long").alias("fresh"),
                 timeless.alias("timeless"), behind.alias("behind")),
        F.struct(F.coalesce("until", F.lit("9999-12-31").cast("date")).alias("run_date"), F.lit(0).cast("long").alias("fresh"),
                 (-timeless).alias("timeless"), (-behind).alias("behind")))
    per_date = (rows.select(F.inline(changes)).groupBy("run_date")
                .agg(*[F.sum(c).alias(c) for c in ("fresh", "timeless", "behind")]))
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)  # a row for each date at most
    totals = per_date.select("run_date", "fresh", *[F.sum(c).over(so_far).alias(c) for c in ("timeless", "behind")])
    return totals.join(steps, "run_date").select(
        F.lit(entity).alias("entity"), "run_date", (F.col("fresh") + F.col("timeless")).alias("rows_loaded"),
        F.timestamp_micros("after").alias("load_cursor"), F.col("behind").alias("rows_behind"))


def replay_warehouse_loads(spark: SparkSession, root: str, days_per_step: int | None = None,
                           warehouse: TableStore | None = None) -> DataFrame:
    """The daily loads of all entities from their first extraction date on; see :func:`replay_loads`."""
    tables = TableSet(spark, root)
    warehouse = warehouse or TableStore(spark, new_run_dir(spark, "warehouse-loads"))
    return every_entity(lambda e: replay_loads(tables.raw(e), e, warehouse, days_per_step), ENTITIES)
