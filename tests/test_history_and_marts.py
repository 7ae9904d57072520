"""History, dimensions, joins and facts on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators import history as H
from starmart.operators import quality as Q
from starmart.operators.joins import point_in_time_join

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def naive(*args):
    return dt.datetime(*args)


def test_history_from_log_ignores_stale_and_equal(spark):
    # one key updated Jan 1, Feb 1, then an older Jan 15 record served again, then a replay
    log = spark.createDataFrame([
        ("k", "a", ts(2024, 1, 1), ts(2024, 1, 2)),
        ("k", "b", ts(2024, 2, 1), ts(2024, 2, 2)),
        ("k", "c", ts(2024, 1, 15), ts(2024, 2, 3)),
        ("k", "b", ts(2024, 2, 1), ts(2024, 2, 3, 0, 5)),
        ("n", "x", None, ts(2024, 2, 3)),
    ], "product_id string, sku string, updated_at timestamp, _extracted_at timestamp")
    cols = ["product_id", "sku", "updated_at", "valid_from", "valid_to"]
    got = sorted(tuple(r) for r in H.snapshot_history(log, "product_id", cols).collect())
    assert got == [("k", "a", naive(2024, 1, 1), naive(2024, 1, 1), naive(2024, 2, 1)),
                   ("k", "b", naive(2024, 2, 1), naive(2024, 2, 1), None)]
    backfill = sorted(tuple(r) for r in H.scd2_from_log(log, "product_id", cols).collect())
    assert sorted(r[3] for r in backfill) == [naive(2024, 1, 1), naive(2024, 1, 15), naive(2024, 2, 1)]


def test_scd2_apply_is_idempotent(spark):
    cols = ["customer_id", "segment", "updated_at", "valid_from", "valid_to"]
    history = spark.createDataFrame([
        ("a", "retail", ts(2024, 1, 1), ts(2024, 1, 1), None),
        ("b", "vip", ts(2024, 1, 5), ts(2024, 1, 5), None),
    ], "customer_id string, segment string, updated_at timestamp, valid_from timestamp, valid_to timestamp")
    batch = spark.createDataFrame([
        ("a", "vip", ts(2024, 2, 1)), ("b", "retail", ts(2024, 1, 5)), ("c", "online", ts(2024, 3, 1)),
        ("d", "online", None),
    ], "customer_id string, segment string, updated_at timestamp")
    once = H.scd2_apply(history, batch, "customer_id", cols)
    twice = H.scd2_apply(once, batch, "customer_id", cols)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [
        ("a", "retail", naive(2024, 1, 1), naive(2024, 1, 1), naive(2024, 2, 1)),
        ("a", "vip", naive(2024, 2, 1), naive(2024, 2, 1), None),
        ("b", "vip", naive(2024, 1, 5), naive(2024, 1, 5), None),
        ("c", "online", naive(2024, 3, 1), naive(2024, 3, 1), None),
    ]
    assert sorted(tuple(r) for r in twice.collect()) == rows
    changes = batch.withColumn("_extracted_at", F.lit(ts(2024, 3, 2)))
    applied = H.scd2_apply_changes(history, changes, "customer_id", cols, ["_extracted_at"])
    assert sorted(tuple(r) for r in applied.collect()) == rows


def test_point_in_time_join_bounds(spark):
    versions = spark.createDataFrame([
        ("k", "v1", ts(2024, 1, 1), ts(2024, 2, 1)), ("k", "v2", ts(2024, 2, 1), None),
    ], "key string, name string, valid_from timestamp, valid_to timestamp")
    facts = spark.createDataFrame([(1, "k", ts(2023, 12, 31)), (2, "k", ts(2024, 1, 31)),
                                   (3, "k", ts(2024, 2, 1)), (4, None, ts(2024, 2, 1))],
                                  "id int, key string, at timestamp")
    got = dict((r.id, r.name) for r in point_in_time_join(facts, versions, "key", "at", ["name"]).collect())
    assert got == {1: None, 2: "v1", 3: "v2", 4: None}


def test_calendar_first_day(spark):
    holidays = spark.createDataFrame([(dt.date(2023, 1, 1), "New year"), (dt.date(2023, 1, 1), "Other"),
                                      (dt.date(2030, 1, 1), "Outside")], "holiday_date date, holiday_name string")
    cal = D.dim_date(spark, holidays)
    assert cal.count() == 1096
    first = cal.where(F.col("date_key") == 20230101).collect()[0]
    assert (first.day_of_week, first.week_of_year, first.is_weekend, first.is_public_holiday) == (0, 52, True, True)
    assert first.day_name == "Sunday   " and first.month_name == "January  " and first.month_abbr == "Jan"
    may = cal.where(F.col("date_key") == 20230503).collect()[0]
    assert may.month_name == "May      " and may.day_name == "Wednesday" and may.year_month == "2023-05"


def test_dimension_names_and_markup(spark):
    history = spark.createDataFrame([
        ("p1", Decimal("80.00"), Decimal("100.00"), ts(2024, 1, 1), None),
        ("p2", Decimal("0.00"), Decimal("100.00"), ts(2024, 1, 1), None),
        ("p3", None, Decimal("5.00"), ts(2024, 1, 1), None),
    ], "product_id string, cost_price decimal(12,2), selling_price decimal(12,2), valid_from timestamp, "
       "valid_to timestamp")
    for c in ["sku", "product_name", "category", "sub_category", "brand", "supplier"]:
        history = history.withColumn(c, F.lit(None).cast("string"))
    history = history.withColumn("is_deleted", F.lit(False))
    got = {r.product_id: (r.gross_margin, r.margin_pct) for r in D.dim_product(history).collect()}
    assert got == {"p1": (Decimal("20.00"), Decimal("25.00")), "p2": (Decimal("100.00"), None),
                   "p3": (None, None)}
    people = spark.createDataFrame([("e1", "Ada", None, "S1")], "employee_id string, first_name string, "
                                   "last_name string, store_id string")
    for c in ["email", "role"]:
        people = people.withColumn(c, F.lit(None).cast("string"))
    people = people.withColumn("hired_date", F.lit(None).cast("date")).withColumn("is_deleted", F.lit(False))
    assert D.dim_employee(people).collect()[0].full_name is None


def _sales_inputs(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "s1", "e1", ts(2024, 3, 1, 12), "paid", False),
        ("o2", "c1", "s1", "e1", ts(2024, 3, 1, 12), "cancelled", True),
    ], "order_id string, customer_id string, store_id string, employee_id string, ordered_at timestamp, "
       "status string, is_deleted boolean")
    items = spark.createDataFrame([
        ("i1", "o1", "p1", 3, Decimal("19.99"), Decimal("12.5"), Decimal("52.47")),
        ("i2", "o2", "p1", 1, Decimal("19.99"), Decimal("0"), Decimal("19.99")),
        ("i3", "o9", "p1", 1, Decimal("19.99"), Decimal("0"), Decimal("19.99")),
        ("i4", "o1", "p404", 2, Decimal("5.00"), Decimal("0"), None),
    ], "order_item_id string, order_id string, product_id string, quantity int, unit_price decimal(12,2), "
       "discount_pct decimal(10,4), line_total decimal(12,2)")
    customers = spark.createDataFrame([("sk_c1", "c1", ts(2024, 1, 1), None)],
                                      "customer_sk string, customer_id string, valid_from timestamp, valid_to timestamp")
    products = spark.createDataFrame([("sk_p1", "p1", Decimal("10.00"), ts(2024, 1, 1), None)],
                                     "product_sk string, product_id string, cost_price decimal(12,2), "
                                     "valid_from timestamp, valid_to timestamp")
    stores = spark.createDataFrame([("sk_s1", "s1")], "store_sk string, store_id string")
    employees = spark.createDataFrame([("sk_e1", "e1")], "employee_sk string, employee_id string")
    return orders, items, customers, products, stores, employees


def test_sales_line_measures(spark):
    sales = FX.fct_sales(*_sales_inputs(spark))
    got = {r.order_item_id: r for r in sales.collect()}
    assert set(got) == {"i1", "i4"}
    line = got["i1"]
    assert (line.discount_amount, line.revenue, line.gross_profit) == (
        Decimal("2.50"), Decimal("52.47"), Decimal("22.47"))
    assert (line.customer_sk, line.product_sk, line.store_sk, line.order_date_key) == (
        "sk_c1", "sk_p1", "sk_s1", 20240301)
    assert got["i4"].product_sk is None and got["i4"].gross_profit is None


def test_daily_stock_and_negative_days(spark):
    # days 1-5: OUT 2, IN 10, nothing, RETURN 1, OUT 12; plus a movement outside the calendar
    moves = spark.createDataFrame([
        ("p", "s", "OUT", 2, ts(2023, 1, 1, 9)), ("p", "s", "IN", 10, ts(2023, 1, 2, 9)),
        ("p", "s", "RETURN", 1, ts(2023, 1, 4, 9)), ("p", "s", "OUT", 12, ts(2023, 1, 5, 9)),
        ("p", "s", "IN", 99, ts(2022, 12, 31, 9)), ("p", "s", "OUT", None, ts(2023, 1, 5, 10)),
        (None, "s", "IN", 1, ts(2023, 1, 1, 9)),
    ], "product_id string, store_id string, movement_type string, quantity int, moved_at timestamp")
    products = spark.createDataFrame([("sk", "p", None)], "product_sk string, product_id string, valid_to timestamp")
    stores = spark.createDataFrame([("st", "s")], "store_sk string, store_id string")
    cal = D.Calendar(dt.date(2023, 1, 1), dt.date(2023, 1, 6))
    inv = FX.fct_inventory_daily(moves, products, stores, cal)
    rows = sorted((r.snapshot_date.day, r.units_moved, r.end_of_day_stock)
                  for r in inv.where(F.col("product_id") == "p").collect())
    assert rows == [(1, -2, -2), (2, 10, 8), (3, 0, 8), (4, 1, 9), (5, -12, -3), (6, 0, -3)]
    assert inv.count() == 12
    bad = sorted(r.snapshot_date.day for r in Q.check_negative_stock(inv).where(F.col("product_id") == "p").collect())
    assert bad == [5, 6]
    every = sorted(r.snapshot_date.day for r in Q.check_negative_stock(inv, False)
                   .where(F.col("product_id") == "p").collect())
    assert every == [1, 5, 6]


def test_daily_stock_over_many_months(spark):
    cal = D.Calendar(dt.date(2023, 1, 1), dt.date(2023, 4, 10))
    moved = {"early": {-5: 9, 0: 4, 31: -1, 32: 2, 99: 5}, "late": {40: 3, 63: -7, 64: 1, 130: 8}, "outside": {-1: 2}}
    moves = spark.createDataFrame([(p, "s", "IN", q, ts(2023, 1, 1, 9) + dt.timedelta(days=d)) for p, days in moved.items() for d, q in days.items()],
                                  "product_id string, store_id string, movement_type string, quantity int, moved_at timestamp")
    products = spark.createDataFrame([], "product_sk string, product_id string, valid_to timestamp")
    stores = spark.createDataFrame([("st", "s")], "store_sk string, store_id string")
    for opening in (False, True):
        expected = {(p, d, days.get(d, 0), sum(q for at, q in days.items() if at <= d and (opening or at >= 0)))
                    for p, days in moved.items() for d in range(cal.days)}
        found = FX.fct_inventory_daily(moves, products, stores, cal, opening_balance=opening).collect()
        assert len(found) == 3 * cal.days
        assert {(r.product_id, (r.snapshot_date - cal.start).days, r.units_moved, r.end_of_day_stock) for r in found} == expected


def test_lifecycle_hours_and_milestones(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "s1", ts(2024, 1, 1, 10, 0), ts(2024, 1, 1, 10, 9), None, None, None, "paid", False),
        ("o2", "c1", "s1", ts(2024, 1, 3), None, ts(2024, 1, 2), None, None, "shipped", False),
    ], "order_id string, customer_id string, store_id string, ordered_at timestamp, paid_at timestamp, "
       "shipped_at timestamp, delivered_at timestamp, cancelled_at timestamp, status string, is_deleted boolean")
    orders = orders.withColumn("total_amount", F.lit(None).cast("decimal(12,2)")).withColumn(
        "discount_amount", F.lit(None).cast("decimal(12,2)"))
    customers = spark.createDataFrame([("old", "c1", ts(2023, 1, 1)), ("new", "c1", None)],
                                      "customer_sk string, customer_id string, valid_to timestamp")
    stores = spark.createDataFrame([("st", "s1")], "store_sk string, store_id string")
    life = {r.order_id: r for r in FX.fct_order_lifecycle(orders, customers, stores).collect()}
    o1 = life["o1"]
    assert o1.hours_to_payment == Decimal("0.2") and o1.hours_to_shipment is None
    assert o1.shipped_date_key is None and o1.customer_sk == "new"
    assert Q.check_milestone_order(FX.fct_order_lifecycle(orders, customers, stores)).count() == 0


def test_segment_migration_window_edges(spark):
    from starmart.operators.reports import segment_migration
    change = ts(2024, 6, 1, 12)
    customers = spark.createDataFrame([
        ("v1", "c1", "retail", ts(2024, 1, 1), change), ("v2", "c1", "vip", change, None),
        ("w1", "c2", None, ts(2024, 1, 1), ts(2024, 2, 1)), ("w2", "c2", None, ts(2024, 2, 1), None),
    ], "customer_sk string, customer_id string, segment string, valid_from timestamp, valid_to timestamp")
    lo, hi = change - dt.timedelta(days=90), change + dt.timedelta(days=90)
    times = {"o1": lo, "o2": lo - dt.timedelta(microseconds=1), "o3": change - dt.timedelta(days=30),
             "o4": change, "o5": change + dt.timedelta(days=89, hours=23), "o6": hi,
             "o7": change - dt.timedelta(microseconds=1)}
    orders = spark.createDataFrame([(k, v) for k, v in times.items()], "order_id string, ordered_at timestamp")
    sales = spark.createDataFrame([(f"{k}-{i}", k, "v1" if v < change else "v2", Decimal(10 ** i))
                                   for i, (k, v) in enumerate(times.items())],
                                  "order_item_id string, order_id string, customer_sk string, revenue decimal(12,2)")
    rows = segment_migration(customers, sales, orders).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.customer_id, r.from_segment, r.to_segment) == ("c1", "retail", "vip")
    # before: o1 (1), o3 (100), o7 (1000000); after: o4 (1000), o5 (10000)
    assert r.revenue_before == Decimal("1000101.00") and r.revenue_after == Decimal("11000.00")
