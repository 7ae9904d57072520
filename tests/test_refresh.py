"""Amending stored marts gives what a full build on the new lake gives."""

import datetime as dt
import json

from starmart.functions.keys import key_of
from starmart.operators.dimensions import Calendar
from starmart.plans.refresh import refresh_warehouse
from starmart.sources.sinks import TableStore

QUARTER = Calendar(dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def test_amending_a_table_writes_only_what_changes(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    schema = "product_id string, store_id string, stock long"
    store.publish("stock", spark.createDataFrame([(p, s, 1) for p in ("a", "b", None, "") for s in ("x", "y")], schema))
    first = store.versions("stock")[0]
    for n in range(2, 13):
        # The rows of a/x are replaced by two, those without a product go, and b/z comes and changes.
        rows = spark.createDataFrame([("a", "x", n), ("a", "x", n), ("b", "z", n)], schema)
        keys = spark.createDataFrame([("a", "x"), (None, "x"), ("b", "z")], "p string, s string").select(key_of("p", "s").alias("key"))
        store.amend("stock", ["product_id", "store_id"], keys, rows)
        found = sorted(((r.product_id or "", r.store_id, r.stock) for r in store.read("stock").collect()))
        assert found == [("", "y", 1), ("", "y", 1), ("a", "x", n), ("a", "x", n), ("a", "y", 1), ("b", "x", 1), ("b", "y", 1), ("b", "z", n)]
        written = spark.read.parquet(store.current_path("stock")).count()
        assert written == (8 if n == 10 else 3)
    assert store.read_version("stock", first).count() == 8
