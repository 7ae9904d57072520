"""Landing API pages: flattening, keys, last arrival, upserts, cursors, streams."""

import datetime as dt
import json

from pyspark.sql import functions as F

from starmart.sources import lake as L

UTC = dt.timezone.utc


def page_rows(spark, pages):
    rows = [(i + 1, entity, dt.datetime(2025, 12, 27, tzinfo=UTC), no, fetched, body)
            for i, (entity, no, fetched, body) in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, entity string, requested_since timestamp, "
                                       "page_no int, fetched_at timestamp, body string")


def body(records):
    return json.dumps({"data": records, "has_more": False, "next_cursor": None})


def test_upsert_replaces_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 0), ("c", 3)], "k string, v int")
    once = L.upsert(target, batch, "k")
    twice = L.upsert(once, batch, "k")
    assert sorted(map(tuple, once.collect())) == [("a", 1), ("b", 0), ("c", 3)]
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_incremental_scan_pushes_filter(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/raw_orders.parquet")
    since = dt.datetime(2025, 1, 1, tzinfo=UTC)
    scan = L.incremental_scan(log, since)
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "updated_at" in plan
    expected = log.where((F.col("updated_at") > F.lit(since)) | F.col("updated_at").isNull()).count()
    assert scan.count() == expected
