"""Physical plans: no Python in the hot path, scans pruned, grid not shuffled."""

import os

from pyspark.sql import functions as F

from starmart.operators.quality import repeated_values
from starmart.plans import jobs
from starmart.plans.warehouse import Warehouse
from starmart.session import local_path
from starmart.sources.sinks import TableStore


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf0001):
    w = Warehouse(spark, sf0001, persist=False)
    for df in [w.fct_sales, w.fct_payments, w.fct_order_lifecycle, w.fct_inventory_daily,
               jobs.revenue_by_store(spark, sf0001), jobs.product_pareto(spark, sf0001)]:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "MapInPandas" not in plan


def test_staging_reads_only_payload_columns(spark, sf0001):
    plan = plan_of(Warehouse(spark, sf0001).stg_orders)
    assert "ReadSchema: struct<order_id:string,raw_data:string,_extracted_at:timestamp>" in plan


def test_inventory_grid_is_neither_shuffled_nor_sorted(spark, sf0001):
    w = Warehouse(spark, sf0001, persist=False)
    plan = w.fct_inventory_daily._jdf.queryExecution().executedPlan().toString()
    generate = plan.find("Generate posexplode")
    assert generate > 0
    # every exchange, sort and window sits below (after, in the text) the grid generator
    assert not any(step in plan[:generate] for step in ("Exchange", "Sort", "Window"))


def test_inventory_days_are_not_generated_one_by_one(spark, sf0001):
    plan = plan_of(Warehouse(spark, sf0001, persist=False).fct_inventory_daily)
    assert 0 < plan.find("BroadcastHashJoin [chunk") < plan.find("Generate")


def test_lake_records_are_staged_without_a_shuffle(spark, sf0001):
    w = Warehouse(spark, sf0001)
    w.stage_as_they_are()
    assert "Exchange" not in plan_of(w.stg_orders)


def test_daily_keys_take_little_space(spark, tmp_path):
    keys = spark.range(0, 200_000, 1, 2).select(F.concat(F.substring(F.md5(F.expr("string(id div 1000)")), 1, 24),
                                                         F.lpad(F.lower(F.hex(F.col("id") % 1000)), 8, "0")).alias("key"))
    files = TableStore(spark, str(tmp_path)).publish("keys", keys).inputFiles()
    assert sum(os.path.getsize(local_path(f)) for f in files) < 2 * 200_000


def test_unique_keys_are_grouped_once(spark):
    plan = plan_of(repeated_values(spark.range(100).select(F.hex("id").alias("key")), "key"))
    assert plan.count("Range (") == 2  # one for the groups, one for the values of those that repeat some
