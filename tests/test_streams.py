"""Streams write only what their batches change. Records and pages are made up for the tests."""

import datetime as dt
import json
import os
import shutil

from pyspark.sql import functions as F

from starmart.sources.merged import BucketedTable
from starmart.sources.sinks import TableStore
from starmart.streaming import refresh_lifecycle, stream_scd2, stream_upsert


def with_logs(root, target, *names):
    """Writable copies of tables, each as a folder of part files."""
    for name in names:
        os.makedirs(f"{target}/{name}.parquet")
        shutil.copyfile(f"{root}/{name}.parquet", f"{target}/{name}.parquet/part-0.parquet")


def test_a_small_batch_of_pages_writes_few_rows(spark, sf0001, tmp_path):
    entities = ["customers", "products", "stores", "employees", "orders", "order_items", "payments", "inventory_movements", "payment_methods"]
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    with_logs(sf0001, root, "api_pages", "extract_cursors", *[f"raw_{e}" for e in entities])
    before = stream_upsert(spark, root, state)
    record = {"id": "STR-001", "name": "New name", "updatedAt": "2026-02-01T00:00:00Z"}
    page = [(10**9, "stores", dt.datetime(2026, 2, 1), 1, dt.datetime(2026, 2, 2), json.dumps({"data": [record]}))]
    (spark.createDataFrame(page, spark.read.parquet(f"{root}/api_pages.parquet").schema)
     .coalesce(1).write.mode("append").parquet(f"{root}/api_pages.parquet"))
    held = before.collect()
    after = stream_upsert(spark, root, state)
    store = TableStore(spark, f"{state}/tables")
    assert len(store.versions("lake_changes")) == 2 and store.read("lake_changes").count() == 1
    new = {(r.entity, r.record_key): r.raw_data for r in after.collect()}
    old = {(r.entity, r.record_key): r.raw_data for r in held}
    assert json.loads(new.pop(("stores", "STR-001"))) == record
    old.pop(("stores", "STR-001"))
    assert new == old


def test_a_batch_of_one_customer_rewrites_one_bucket(spark, sf0001, tmp_path):
    root, state = str(tmp_path / "tables"), str(tmp_path / "state")
    with_logs(sf0001, root, "raw_customers", "raw_products")
    stream_scd2(spark, root, state)
    history = BucketedTable(TableStore(spark, f"{state}/tables"), "history_customers", "customer_id")
    before = history.places()
    record = {"id": "CUS-new", "firstName": "Ada", "updatedAt": "2026-02-01T00:00:00Z"}
    row = [("CUS-new", json.dumps(record), dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2))]
    (spark.createDataFrame(row, spark.read.parquet(f"{root}/raw_customers.parquet").schema)
     .coalesce(1).write.mode("append").parquet(f"{root}/raw_customers.parquet"))
    found = stream_scd2(spark, root, state)
    after = history.places()
    assert [b for b in after if after[b] != before.get(b)] == history.touched_by(spark.createDataFrame([("CUS-new",)], "customer_id string"))
    assert found.where("customer_id = 'CUS-new'").count() == 1
    assert found.select("customer_id", "valid_from").distinct().count() == found.count()


def test_a_stored_lifecycle_is_amended_not_rebuilt(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    amended = refresh_lifecycle(spark, sf0001, store)
    marked = amended.withColumn("status", F.lit("made up"))
    store.publish("fct_order_lifecycle", marked)
    again = refresh_lifecycle(spark, sf0001, store)
    kept = again.where("status = 'made up'")
    assert 0 < kept.count() < again.count() == amended.count()
    assert again.drop("status").exceptAll(amended.drop("status")).isEmpty()
