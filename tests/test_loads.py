"""Merged tables and incremental loads against a day-by-day simulation over made-up logs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.plans.loads import LoadError, replay_loads, replicate, replicate_to_warehouse, warehouse_copy
from starmart.sources.lake import lake_state
from starmart.sources.merged import MergedTable
from starmart.sources.sinks import TableStore
from starmart.sources.tables import ENTITY_KEYS, TableSet

START = dt.datetime(2024, 1, 1, 2)
LOG = "store_id string, raw_data string, updated_at timestamp, _extracted_at timestamp"


def made_up_log():
    """Pulls over 25 days with stale records, repeated payloads and missing update times."""
    pick = random.Random(4)
    rows, times = [], set()
    for _ in range(160):
        day, key = pick.choice([0, 1, 2, 3, 5, 8, 9, 14, 20, 24]), f"s{pick.randrange(25)}"
        pulled = START + dt.timedelta(days=day, minutes=pick.randrange(600))
        if (key, pulled) not in times:
            times.add((key, pulled))
            updated = None if pick.random() < 0.1 else pulled - dt.timedelta(hours=pick.choice([1, 20, 40, 200]))
            rows.append((key, f'{{"v":{pick.randrange(3)}}}', updated, pulled))
    return rows


def simulated(rows):
    lake, copy, cursor, out = {}, {}, dt.datetime(1970, 1, 1), []
    for date in sorted({r[3].date() for r in rows}):
        for key, data, updated, _ in sorted((r for r in rows if r[3].date() == date), key=lambda r: r[3]):
            lake[key] = (data, updated)
        changed = {k: v for k, v in lake.items() if v[1] is None or v[1] > cursor}
        copy.update(changed)
        cursor = max([cursor, *[v[1] for v in changed.values() if v[1]]])
        behind = sum(k not in copy or copy[k][0] != v[0] for k, v in lake.items())
        out.append(("stores", date, len(changed), cursor, behind))
    return out, {k: v[0] for k, v in copy.items()}


@pytest.mark.parametrize("step", [None, 3])
def test_replayed_loads_equal_daily_ones_and_resume(spark, tmp_path, step):
    rows = made_up_log()
    log = spark.createDataFrame(rows, LOG)
    expected, copy = simulated(rows)
    store = TableStore(spark, str(tmp_path))
    replay_loads(log.where(F.col("_extracted_at") < START + dt.timedelta(days=7)), "stores", store, step)
    found = replay_loads(log, "stores", store, step)
    assert sorted(map(tuple, found.collect())) == expected
    assert {r.store_id: r.raw_data for r in warehouse_copy(store, "stores").read().collect()} == copy
    assert sorted(map(tuple, replay_loads(log, "stores", store).collect())) == expected


def test_later_loads_start_from_the_saved_cursor(spark, sf0001, tmp_path):
    tables, store = TableSet(spark, sf0001), TableStore(spark, str(tmp_path))
    lakes = {e: lake_state(tables.raw(e), ENTITY_KEYS[e]) for e in ("orders", "stores")}
    cursors = {"orders": dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)}
    assert replicate(lakes, cursors, store).where("updated_at <= '2025-06-01' and entity = 'orders'").isEmpty()
    first = sorted(map(tuple, warehouse_copy(store, "orders").read().collect()))
    assert replicate(lakes, cursors, store).where("updated_at is not null").isEmpty()
    assert sorted(map(tuple, warehouse_copy(store, "orders").read().collect())) == first
    assert warehouse_copy(store, "stores").read().count() == lakes["stores"].count()


def test_other_entities_load_when_one_fails(spark, tmp_path):
    good = spark.createDataFrame(made_up_log()[:9], LOG)
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(LoadError, match="orders"):
        replicate({"orders": good, "stores": lake_state(good, "store_id")}, {}, store)
    assert warehouse_copy(store, "stores").read().count() > 0


def test_merged_table_keeps_the_last_row_and_takes_new_columns(spark, tmp_path):
    table = MergedTable(TableStore(spark, str(tmp_path)), "t", ["k"])
    assert table.read() is None
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), "1")
    table.write(spark.createDataFrame([(2, "c", 5), (3, "d", None)], "k int, v string, w int"), "2")
    table.write(spark.createDataFrame([(9, "not written twice")], "k int, v string"), "2")
    merged = [(1, "a", None), (2, "c", 5), (3, "d", None)]
    assert sorted(map(tuple, table.read().collect())) == merged
    assert sorted(map(tuple, table.read("1").collect())) == [(1, "a"), (2, "b")]
    table.compact()
    assert table.batches() == ("2", []) and sorted(map(tuple, table.read().collect())) == merged


def test_every_entity_is_copied(spark, sf0001):
    assert replicate_to_warehouse(spark, sf0001).select("entity").distinct().count() > 1
