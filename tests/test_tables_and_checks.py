"""Generic table operators and quality checks on small hand-built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.operators import quality as Q
from starmart.operators.ranking import competition_rank, running_totals


def test_surrogate_key_text(spark):
    df = spark.createDataFrame([("ORD-00000000001", "PRD-0000001", 2), ("a", None, None)],
                               "o string, p string, q int")
    keys = [r.k for r in df.select(surrogate_key("o", "p", "q").alias("k")).collect()]
    assert keys[0] == "985aa4e1f84511e23592dd5e4102207e"
    assert keys[1] is not None and len(keys[1]) == 32


def test_running_totals_match_a_plain_window(spark):
    import random
    rnd = random.Random(7)
    rows = [(f"k{i:03d}", rnd.choice([1, 2, 3, 5, 8, None])) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    ranked = running_totals(df.fillna(0, ["v"]), [F.col("v").desc(), F.col("k")], {"cum": F.col("v")},
                            row_number="rn", partitions=7).collect()
    ordered = sorted(((-(v or 0), k), v or 0) for k, v in rows)
    expect, total = {}, 0
    for i, ((_, k), v) in enumerate(ordered):
        total += v
        expect[k] = (i + 1, total)
    assert {r.k: (r.rn, r.cum) for r in ranked} == expect
    ranks = {r.k: r.rank for r in competition_rank(df, "v", "rank", partitions=5).collect()}
    values = [v for _, v in rows]
    for k, v in rows:
        greater = sum(1 for w in values if w is not None and (v is None or w > v))
        assert ranks[k] == 1 + greater


def test_simple_checks(spark):
    df = spark.createDataFrame([("a", "x@y", 5), ("b", "x@y", None), ("c", None, 2000), ("d", " ", 0)],
                               "id string, email string, q int")
    assert Q.check_not_null(df, "email").count() == 1
    assert [tuple(r) for r in Q.check_unique(df, "email").collect()] == [("x@y", 2)]
    assert Q.check_accepted_range(df, "q", 1, 1000).count() == 2
    assert Q.check_not_empty_string(df, ["email"], ["id"]).count() == 1
    assert Q.check_not_empty_string(df, ["email"], ["id"], trim=False).count() == 0
    assert Q.check_expression(df, F.col("q") > 1).count() == 1


def test_row_count_and_equality_checks(spark):
    a = spark.createDataFrame([(1, 1.00001), (2, 2.0), (2, 2.0)], "id int, x double")
    b = spark.createDataFrame([(1, 1.00002), (2, 2.0)], "id int, x double")
    assert Q.check_equality(a, b, ["id", "x"], precision=4).count() == 0
    assert Q.check_equality(a, b, ["id", "x"], precision=8).count() == 2
    assert Q.equality_failures(a, b, Q.check_equality(a, b, ["id", "x"], precision=4)).collect()[0][0] == 1
    assert Q.check_equal_rowcount(a, b).collect()[0].failures == 1
    assert Q.check_fewer_rows(b, b).collect()[0].failures == 1
    grouped = Q.check_equal_rowcount(a, b.where("id = 1"), ["id"]).collect()
    assert [(r.id, r.failures) for r in grouped] == [(1, 0)]


def test_proportion_ranges_and_sequences(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, None, 1)] + [(i, i, i) for i in range(3, 11)],
                               "id int, point_5 int, point_9 int")
    assert Q.check_not_null_proportion(df, "point_5", at_least=0.9).count() == 0
    assert Q.check_not_null_proportion(df, "point_5", at_least=0.95).count() == 1
    assert Q.check_not_null_proportion(df, "point_5", at_most=0.85).count() == 1
    ranges = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (1, dt.date(2024, 2, 1), None),
        (2, dt.date(2024, 1, 1), dt.date(2024, 2, 1)), (2, dt.date(2024, 3, 1), dt.date(2024, 4, 1)),
    ], "sid int, lo date, hi date")
    assert Q.check_exclusive_ranges(ranges, "lo", "hi", ["sid"], "allowed",
                                    open_upper=dt.date(9999, 12, 31)).count() == 0
    bad = Q.check_exclusive_ranges(ranges, "lo", "hi", ["sid"], "not_allowed",
                                   open_upper=dt.date(9999, 12, 31)).collect()
    assert [(r.sid, r.lo) for r in bad] == [(2, dt.date(2024, 1, 1))]
    seq = spark.createDataFrame([(1, 2), (2, 4), (3, 7)], "a int, v int")
    assert [r.v for r in Q.check_sequential(seq, "v", 2, order="a").collect()] == [7]
    times = spark.createDataFrame([(dt.datetime(2024, 1, 1, h),) for h in (0, 1, 3)], "t timestamp")
    assert Q.check_sequential(times, "t", interval="1 HOUR").count() == 1


def test_summary_status_and_gate(spark):
    counts = spark.createDataFrame([("m", "c", "unique", 0), ("m", "c", "not_null", 3), ("rule", None, "r", 5)],
                                   "model string, column_name string, test string, failures long")
    summary = Q.quality_summary(counts, {("m", "c", "not_null"): (0, 10), ("rule", None, "r"): (10, 10)})
    assert [r.status for r in summary.orderBy("test").collect()] == ["warn", "pass", "pass"]
    with pytest.raises(Q.QualityGateError):
        Q.enforce(Q.quality_summary(counts))


def test_unique_keys_are_counted_without_moving_each(spark):
    texts = ["k-00", "k-00", "k-0g", "k-01", "5", "05", "", "", "é", "é", "é", None, None]
    df = spark.createDataFrame([(t, len(t or "")) for t in texts], "t string, n int")
    assert Q.repeated_values(df, "t").first().failures == 3
    assert Q.repeated_values(df, "n").first().failures == 3
    days = spark.range(100_000).select(F.format_string("pair%04d-%02x", F.expr("id div 100"), F.expr("id % 100")).alias("k"))
    groups = Q.value_places(days, "k").groupBy("_group").agg(F.bit_count(F.bit_or("_bit")).alias("bits"), F.count("*").alias("n"))
    assert groups.count() == 2000 and groups.where("n > bits").count() == 0


def test_negative_days_travel_in_spans_and_repeats_are_kept(spark):
    day = dt.date(2024, 1, 1)
    rows = [("p", None, day + dt.timedelta(i), int(i == 1), -2) for i in range(200)]
    rows += [("p", None, day + dt.timedelta(5), 0, -2)] * 2 + [("p", "s", day, 0, -1), (None, None, None, 1, -1)]
    inventory = spark.createDataFrame(rows, "product_id string, store_id string, snapshot_date date, units_moved long, end_of_day_stock long")
    found = Q.check_negative_stock(inventory)
    want = [r[:3] + r[4:] for r in rows[2:202]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_bit_or" in plan[plan.index("Window"):]
