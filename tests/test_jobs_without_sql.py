"""Jobs without reference SQL, checked by brute force or round trips."""

import json
import math

import pytest
from pyspark.sql import functions as F
from starmart.plans import checks, jobs, utilities
from starmart.plans.warehouse import Warehouse
from starmart.sources.lake import lake_state
from starmart.sources.tables import ENTITY_KEYS, TableSet


def test_approximate_reach_within_tolerance(spark, sf001):
    w = Warehouse(spark, sf001, persist=False)
    exact = (w.fct_sales.join(w.dim_date.select(F.col("date_key").alias("order_date_key"), "year_month"),
                              "order_date_key")
             .join(w.dim_store.select("store_sk", "store_id"), "store_sk")
             .join(w.dim_customer.select("customer_sk", "customer_id"), "customer_sk")
             .groupBy("store_id", "year_month").agg(F.count_distinct("customer_id").alias("exact")))
    approx = jobs.approx_customer_reach(spark, sf001)
    rows = approx.join(exact, ["store_id", "year_month"], "full").collect()
    assert rows and all(r.exact is not None and r.approx_customers is not None for r in rows)
    assert all(abs(r.approx_customers - r.exact) <= 0.05 * r.exact for r in rows)


def haversine_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * 3961 * math.asin(math.sqrt(a)) * 1.60934


def test_pair_distances_brute_force(spark, sf0001):
    tables = TableSet(spark, sf0001)
    coords = {}
    for entity in ("customers", "stores"):
        for r in lake_state(tables.raw(entity), ENTITY_KEYS[entity]).collect():
            payload = json.loads(r.raw_data)
            coords[r[0]] = (payload.get("latitude"), payload.get("longitude"))
    got = {r.order_id: r for r in utilities.pair_distances(spark, sf0001).collect()}
    expected = {}
    for o in jobs.stg_orders(spark, sf0001).collect():
        c, s = coords.get(o.customer_id), coords.get(o.store_id)
        if c and s and None not in c and None not in s:
            expected[o.order_id] = haversine_km(*c, *s)
    assert set(got) == set(expected)
    assert all(abs(got[k].distance - v) < 1e-6 for k, v in expected.items())
    with pytest.raises(ValueError):
        utilities.pair_distances(spark, sf0001, unit="yd")


def test_suite_counts_agree_with_single_checks(spark, sf0001):
    staging = {(r.model, r.column_name, r.test): r.failures
               for r in checks.staging_schema_tests(spark, sf0001).collect()}
    assert len(staging) == 25
    assert staging[("stg_customers", "email", "not_null")] == checks.check_not_null(spark, sf0001).count()
    assert staging[("stg_customers", "segment", "accepted_values")] == \
        checks.check_accepted_values(spark, sf0001).count()
    marts = {(r.model, r.column_name, r.test): r.failures
             for r in checks.mart_schema_tests(spark, sf0001).collect()}
    assert len(marts) == 43
    w = Warehouse(spark, sf0001, persist=False)
    orphans = w.fct_sales.where(F.col("store_sk").isNotNull()).join(
        w.dim_store.select("store_sk"), "store_sk", "left_anti").count()
    assert marts[("fct_sales", "store_sk", "relationships")] == orphans
    nulls = w.fct_sales.where(F.col("customer_sk").isNull()).count()
    assert marts[("fct_sales", "customer_sk", "not_null")] == nulls


def test_scd2_apply_job_is_stable(spark, sf0001):
    once = jobs.scd2_apply(spark, sf0001)
    keys = [F.col(c) for c in ("customer_id", "valid_from")]
    assert once.groupBy(*keys).count().where("count > 1").count() == 0
    open_versions = once.where(F.col("valid_to").isNull()).groupBy("customer_id").count()
    assert open_versions.where("count > 1").count() == 0
