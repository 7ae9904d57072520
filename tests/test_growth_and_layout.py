"""Results that must not depend on table size, file layout or run history."""

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.measures import rounded_ratio
from starmart.operators.facts import stock_cover_days
from starmart.operators.quality import QualityGateError, check_sequential
from starmart.operators.ranking import competition_rank
from starmart.plans import jobs
from starmart.streaming import stream_scd2, stream_upsert


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_many_values(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(30_000).select("id", (F.xxhash64("id") % 25_000).alias("v"))
        values = sorted((r.v for r in df.collect()), reverse=True)
        first = {}
        for place, v in enumerate(values, 1):
            first.setdefault(v, place)
        assert all(first[r.v] == r.rank for r in competition_rank(df, "v", "rank").collect())
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_ratios_are_rounded_once(spark):
    rows = [("1234499.96", "10000000.00", "12.34"), ("-1.00", "3.00", "-33.33"), ("1.00", "8.00", "12.50"),
            ("0.01", "200.00", "0.01"), ("1.00", "0.00", None), (None, "1.00", None)]
    df = spark.createDataFrame([(a and Decimal(a), b and Decimal(b), c and Decimal(c)) for a, b, c in rows],
                               "a decimal(28,2), b decimal(22,2), c decimal(12,2)")
    found = df.select("c", rounded_ratio(F.col("a") * 100, F.col("b"), 2, "decimal(12,2)").alias("r")).collect()
    assert [r.r for r in found] == [r.c for r in found]


def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for path in glob.glob(f"{sf0001}/raw_*.parquet") + [f"{sf0001}/extract_cursors.parquet"]:
        if "raw_customers" not in path:
            shutil.copyfile(path, root / os.path.basename(path))
    for name in ("api_pages", "raw_customers"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    for stream in (stream_upsert, stream_scd2):
        whole, parts = stream(spark, sf0001), stream(spark, str(root))
        assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_a_report_reads_only_the_logs_it_needs(spark, sf0001):
    plan = jobs.revenue_by_store(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    files = " ".join(jobs.revenue_by_store(spark, sf0001).inputFiles())
    assert "raw_orders" in files and "raw_stores" in files and plan
    assert not any(log in files for log in ("raw_customers", "raw_products", "raw_employees"))


def test_stock_cover(spark):
    at = lambda day: dt.datetime(2025, 12, day)
    rows = [("p", "s", "IN", 100, at(1)), ("p", "s", "OUT", 30, at(2)), ("p", "s", "OUT", 10, at(27)),
            ("p", "t", "IN", 5, at(3)), (None, "s", "OUT", 4, at(26))]
    moves = spark.createDataFrame(rows, "product_id string, store_id string, movement_type string, quantity int, moved_at timestamp")
    found = {(r[0], r[1]): tuple(r)[2:] for r in stock_cover_days(moves, dt.date(2025, 12, 26)).collect()}
    assert found == {("p", "s"): (70, 30, 70.0), ("p", "t"): (5, 0, None), (None, "s"): (-4, 4, -30.0)}


def test_monthly_revenue_adds_up(spark, sf0001):
    found = jobs.revenue_by_store_month(spark, sf0001)
    stores = jobs.dim_store(spark, sf0001).count()
    total = jobs.fct_sales(spark, sf0001).where("store_sk is not null and order_date_key is not null").agg(F.sum("revenue")).first()[0]
    assert found.count() == stores * 36 and found.agg(F.sum("total_revenue")).first()[0] == total


def test_a_sequence_over_all_rows_is_checked_in_ranges(spark):
    df = spark.range(30_000).select(F.col("id").alias("at"), F.when(F.col("id") % 997 != 5, F.col("id") + (F.col("id") % 1009 == 3).cast("long")).alias("v"))
    values = [r.v for r in df.orderBy("at").collect()]
    expected = [(i, a) for i, (a, b) in enumerate(zip(values, values[1:]), 1) if a is not None and b is not None and b != a + 1]
    found = check_sequential(df, "v", order="at")
    assert sorted((r["at"], r.previous_v) for r in found.collect()) == expected
    assert check_sequential(df.limit(0), "v", order="at").isEmpty()
