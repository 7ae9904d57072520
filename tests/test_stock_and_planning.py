"""Stock control, forecasts, scorecards and restatements against plain Python versions."""

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators import forecast, reports, restatements, stock
from starmart.plans import jobs
from starmart.plans.warehouse import Warehouse

DAY = dt.timedelta(days=1)
MOVEMENTS = ("product_id string, store_id string, movement_type string, quantity int, moved_at timestamp,"
             "reference_id string, reference_type string")


def test_lines_meet_the_units_that_left_stock(spark):
    shipped = dt.datetime(2024, 5, 1)
    orders = spark.createDataFrame([("o1", False, shipped), ("o2", True, shipped), ("o3", False, None)],
                                   "order_id string, is_deleted boolean, shipped_at timestamp")
    items = spark.createDataFrame(
        [("match", "o1", "p", 3), ("less", "o1", "p", 3), ("none", "o1", "p", 2), ("void", "o2", "p", 5), ("early", "o3", "p", 4),
         ("lost", "o9", "p", 4), ("open", "o1", "p", None), ("back", "o1", "p", -1)],
        "order_item_id string, order_id string, product_id string, quantity int")
    out = [("match", 1), ("match", 2), ("less", 2), ("void", 1), ("early", None), ("stray", 7), (None, 1), (None, 2)]
    rows = [("p", "s", "OUT", q, shipped, ref, "order_item") for ref, q in out]
    rows += [("p", "s", "out", 2, shipped, "none", "order_item"), ("p", "s", "OUT", 2, shipped, "none", "transfer")]
    found = {r[0]: tuple(r)[1:] for r in stock.reconcile_stock(orders, items, spark.createDataFrame(rows, MOVEMENTS)).collect()}
    assert found == {
        "match": (True, "o1", "p", 3, 3, "matched"), "less": (True, "o1", "p", 3, 2, "missing"),
        "none": (True, "o1", "p", 2, 0, "missing"), "void": (True, "o2", "p", 0, 1, "excess"),
        "early": (True, "o3", "p", 0, 0, "matched"), "lost": (True, "o9", "p", 0, 0, "matched"),
        "open": (True, "o1", "p", None, 0, None), "back": (True, "o1", "p", -1, 0, "excess"),
        "stray": (False, None, None, 0, 7, "excess"), None: (False, None, None, 0, 3, "excess")}


def stockouts_day_by_day(rows, calendar, as_of):
    """Walk every pair through every day, as the daily snapshot does."""
    net, out = defaultdict(int), defaultdict(int)
    for product, store, kind, quantity, moved_at, *_ in rows:
        if moved_at is not None:
            net[product, store, moved_at.date()] += (quantity or 0) * (-1 if kind == "OUT" else 1)
            out[product, store, moved_at.date()] += (quantity or 0) * (kind == "OUT")
    found = set()
    for pair in {r[:2] for r in rows}:
        level, counting, run, day = 0, False, [], calendar.start
        while day <= as_of + DAY:
            level += net[(*pair, day)]
            if day <= as_of and counting and level <= 0:
                run.append(day)
            elif run:
                before = sum(out[(*pair, run[0] - i * DAY)] for i in range(1, 31))
                during = sum(out[(*pair, d)] for d in run)
                lost = (Decimal(before * len(run)) / 30 - during).quantize(Decimal("0.01"), ROUND_HALF_UP)
                found.add((*pair, run[0], run[-1], len(run), run[-1] == as_of, during, before, max(lost, Decimal(0))))
                run = []
            counting = counting or net[(*pair, day)] > 0
            day += DAY
    return found


def test_stockouts_equal_a_walk_through_every_day(spark):
    rng = random.Random(5)
    calendar, as_of = D.Calendar(dt.date(2024, 1, 1), dt.date(2024, 6, 30)), dt.date(2024, 5, 31)
    pairs = [("p1", "s1"), ("p1", None), (None, "s1"), *[(f"q{i}", "s2") for i in range(25)]]
    rows = [(*pair, rng.choice(["OUT", "OUT", "IN", "out", None]), rng.choice([None, -2, 1, 2, 3, 4]),
             dt.datetime(2023, 12, 1, 12) + rng.randrange(215) * DAY, None, None) for pair in pairs for _ in range(rng.randrange(1, 30))]
    rows.append(("p1", "s1", "IN", 5, None, None, None))
    found = stock.stockouts(spark.createDataFrame(rows, MOVEMENTS), as_of, calendar).collect()
    expected = stockouts_day_by_day(rows, calendar, as_of)
    assert len(found) == len(expected) > 30 and {tuple(r) for r in found} == expected
    assert stock.stockouts(spark.createDataFrame([], MOVEMENTS), as_of, calendar).count() == 0


def test_scorecard_totals_equal_the_facts(spark, sf0001):
    w = Warehouse(spark, sf0001, persist=False)
    cards = jobs.store_scorecard(spark, sf0001).cache()
    assert cards.count() == w.dim_store.count() * 36
    got = cards.agg(*[F.sum(c) for c in ("revenue", "gross_profit", "orders_placed", "orders_delivered")]).first()
    sales = w.fct_sales.where("store_sk is not null and order_date_key is not null").agg(F.sum("revenue"), F.sum("gross_profit")).first()
    orders = w.fct_order_lifecycle.where("store_sk is not null").agg(F.count("order_date_key"), F.count("delivered_date_key")).first()
    assert tuple(got) == (*sales, *orders)
    month_ends = (w.fct_inventory_daily.where("store_sk is not null and snapshot_date = last_day(snapshot_date)")
                  .groupBy("store_id", F.date_format("snapshot_date", "yyyy-MM")).agg(F.sum("end_of_day_stock")).collect())
    stocked = {(r.store_id, r.year_month): r.closing_stock for r in cards.collect()}
    assert month_ends and all(stocked[r[0], r[1]] == r[2] for r in month_ends)
    assert sum(map(abs, stocked.values())) == sum(abs(r[2]) for r in month_ends)


def test_scorecard_counts_only_home_money(spark):
    def frame(rows, schema):
        return spark.createDataFrame(rows, schema)

    keys = "store_sk string, order_date_key int"
    sales = frame([("a", 20240131, Decimal(5), None), (None, 20240101, Decimal(9), Decimal(9)), ("a", None, Decimal(9), Decimal(9))],
                  f"{keys}, revenue decimal(12,2), gross_profit decimal(18,2)")
    payments = frame([("a", 20240201, Decimal(7), " ngn", False), ("a", 20240201, Decimal(-3), "NGN", True),
                      ("a", 20240201, Decimal(8), "USD", False), ("a", 20240201, Decimal(8), None, False)],
                     "store_sk string, payment_date_key int, amount_paid decimal(12,2), currency string, is_refund boolean")
    lifecycle = frame([("a", 20240105, 20240201), ("a", 20240105, None)], f"{keys}, delivered_date_key int")
    closing = frame([("a", "2024-02", 4)], "store_sk string, year_month string, closing_stock bigint")
    stores, months = frame([("a", "A"), ("b", "B")], "store_sk string, store_id string"), frame([("2024-01",), ("2024-02",)], "year_month string")
    found = {tuple(r) for r in reports.store_scorecard(sales, payments, lifecycle, closing, stores, months).collect()}
    assert found == {("A", "2024-01", 5, 0, 2, 0, 0, 0, 0), ("A", "2024-02", 0, 0, 0, 1, 7, -3, 4),
                     ("B", "2024-01", 0, 0, 0, 0, 0, 0, 0), ("B", "2024-02", 0, 0, 0, 0, 0, 0, 0)}


def test_vip_share_counts_strictly_lower_spending(spark):
    past, columns = dt.datetime(2024, 1, 1), "customer_sk string, customer_id string, segment string, is_deleted boolean, valid_to timestamp"
    customers = spark.createDataFrame(
        [("r0", "r", "online", False, past), ("r1", "r", "retail", False, None), ("t1", "t", "retail", False, None),
         ("idle", "idle", "retail", False, None), ("gone", "gone", "retail", True, None), ("v1", "v", "vip", False, None),
         ("w1", "w", "vip", False, None), ("x1", "x", "vip", False, None), ("y1", "y", "vip", True, None)], columns)
    sales = spark.createDataFrame(
        [("r0", 20250101, "a", Decimal(4)), ("r1", 20251226, "b", Decimal(6)), ("r1", 20251226, "b", None), ("r1", 20251227, "c", Decimal(99)),
         ("t1", 20250601, "d", None), ("idle", 20241226, "e", Decimal(9)), ("gone", 20250601, "f", Decimal(9)),
         ("v1", 20250601, "g", Decimal(10)), ("w1", 20250601, "h", Decimal(3)), ("y1", 20250601, "i", Decimal(1))],
        "customer_sk string, order_date_key int, order_id string, revenue decimal(12,2)")
    assert {tuple(r) for r in reports.vip_candidates(sales, customers).collect()} == {("r", 10, 2, 2 / 3), ("t", 0, 1, 0.0)}
    no_vips = reports.vip_candidates(sales, customers.where("segment != 'vip'")).collect()
    assert {r.customer_id: r.vip_share for r in no_vips} == {"r": None, "t": None}


def test_forecast_equals_a_fit_on_every_day(spark):
    rng = random.Random(3)
    start, as_of = dt.date(2023, 1, 1), dt.date(2024, 3, 15)
    keys = [(start + i * DAY) for i in range(480)]
    rows = [(p, s, int(d.strftime("%Y%m%d")), rng.choice([None, 1, 2, 9, -1])) for p in ("p1", "p2", "p3") for s in ("s1", "s2")
            for d in rng.sample(keys, 150)] + [("p1", None, 20230101, 5), (None, "s1", 20230101, 5), ("p1", "s1", None, 5)]
    sales = spark.createDataFrame(rows, "product_sk string, store_sk string, order_date_key int, quantity int")
    category = {"p1": "Food", "p2": "Food", "p3": None}
    products = spark.createDataFrame(list(category.items()), "product_sk string, category string")
    stores = spark.createDataFrame([("s1", "S1"), ("s2", "S2")], "store_sk string, store_id string")
    dates = D.dim_date(spark, spark.createDataFrame([], "holiday_date date, holiday_name string"), D.DEFAULT_CALENDAR)
    found = forecast.demand_forecast(sales, products, stores, dates, start, as_of, 10).collect()
    demand = defaultdict(lambda: defaultdict(int))
    for product, store, key, quantity in rows:
        if product and store and key:
            demand[store.upper(), category[product]][dt.datetime.strptime(str(key), "%Y%m%d").date()] += quantity or 0

    def effects(d):  # one column per level: not of full rank, which least squares allows
        return [1, (d - start).days, *[d.weekday() == i for i in range(7)], *[d.month == i for i in range(1, 13)]]

    past = [start + i * DAY for i in range((as_of - start).days + 1)]
    design, expected = np.array([effects(d) for d in past], float), {}
    for series, sold in demand.items():
        fit = np.linalg.lstsq(design, np.array([sold.get(d, 0) for d in past], float), rcond=None)[0]
        for i in range(1, 11):
            value = float(np.dot(effects(as_of + i * DAY), fit))
            expected[(*series, as_of + i * DAY)] = value if value >= 0.001 else 0.0
    assert {tuple(r)[:3] for r in found} == set(expected) and len(found) == 40
    assert all(abs(r.expected_units - expected[tuple(r)[:3]]) < 1e-8 for r in found)


def revenue_as_known(orders, items, known_on):
    def state(log):
        last = {}
        for key, payload, pulled in log:
            if pulled.date() <= known_on and (key not in last or pulled > last[key][0]):
                last[key] = (pulled, json.loads(payload))
        return {k: v[1] for k, v in last.items()}

    heads, months = state(orders), defaultdict(lambda: [set(), Decimal(0)])
    for item in state(items).values():
        head = heads.get(item["orderId"])
        if head and not head.get("cancelledAt") and head.get("orderedAt"):
            month = months[head["orderedAt"][:7]]
            month[0].add(item["orderId"])
            month[1] += Decimal(str(item.get("lineTotal") or 0))
    return {month: (len(ids), total) for month, (ids, total) in months.items()}


def test_restatements_equal_a_replay_of_each_report_date(spark):
    rng = random.Random(11)
    orders, items = [], []
    for o in range(40):
        ordered = dt.datetime(2024, 1, 5) + rng.randrange(80) * DAY
        for i in range(rng.randrange(1, 4)):
            pulled = ordered + rng.randrange(70) * DAY + dt.timedelta(seconds=i)
            moved = ordered + 30 * DAY * (rng.random() < 0.2)
            orders.append((f"o{o}", json.dumps({"id": f"o{o}", "orderedAt": moved.isoformat() + "Z" if rng.random() < 0.95 else None,
                                                "cancelledAt": "2024-02-01T00:00:00Z" if rng.random() < 0.25 else None}), pulled))
        for n in range(rng.randrange(0, 4)):
            for i in range(rng.randrange(1, 4)):
                to = o if rng.random() < 0.9 else rng.randrange(45)
                items.append((f"i{o}-{n}", json.dumps({"id": f"i{o}-{n}", "orderId": f"o{to}", "lineTotal": rng.choice([None, 1.5, 20, "7.25"])}),
                              ordered + rng.randrange(70) * DAY + dt.timedelta(seconds=i)))
    columns = "{} string, raw_data string, _extracted_at timestamp"
    logs = [spark.createDataFrame(orders, columns.format("order_id")), spark.createDataFrame(items, columns.format("order_item_id"))]
    found = restatements.revenue_restatements(*logs).collect()
    days = [r[2].date() for r in orders + items]
    expected, before = {}, {}
    for known_on in sorted({d for d in (dt.date(2024, m, 1) for m in range(1, 13)) if min(days) <= d <= max(days)} | {max(days)}):
        for month, (count, total) in revenue_as_known(orders, items, known_on).items():
            expected[month, known_on] = (count, total, total - before[month] if month in before else None)
            before[month] = total
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected) > 10
    assert restatements.revenue_restatements(*[log.limit(0) for log in logs]).count() == 0
