"""Reports for daily operations on a few made-up rows, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from starmart.operators import dimensions as D
from starmart.operators import quality as Q
from starmart.operators import reports as R


def calendar(spark):
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    return D.dim_date(spark, holidays, D.DEFAULT_CALENDAR)


def test_payments_meet_their_orders(spark):
    orders = spark.createDataFrame(
        [("a", False, Decimal(10)), ("b", True, Decimal(5)), ("c", False, None), ("d", False, Decimal(3))],
        "order_id string, is_deleted boolean, total_amount decimal(12,2)")
    payments = spark.createDataFrame(
        [("a", Decimal(4), "NGN", "paid", False), ("a", Decimal(6), " ngn", "paid", False),
         ("a", Decimal(-2), "NGN", "refund", True), ("a", Decimal(9), "USD", "paid", False),
         ("a", Decimal(9), "NGN", "pending", False), ("d", Decimal(4), "NGN", "paid", False),
         ("x", Decimal(1), None, "paid", False), (None, Decimal(1), "NGN", "paid", False), (None, None, "NGN", "paid", False)],
        "order_id string, amount_paid decimal(12,2), currency string, payment_status string, is_refund boolean")
    flagged = spark.createDataFrame([("b",), ("b",), (None,)], "order_id string")
    found = {r.order_id: tuple(r)[1:] for r in R.reconcile_payments(orders, payments, flagged).collect()}
    assert found == {
        "a": (True, False, 10, 10, -2, 1, 0, 0, "settled"), "b": (True, True, 5, 0, 0, 0, 2, 5, "underpaid"),
        "c": (True, False, None, 0, 0, 0, 0, None, None), "d": (True, False, 3, 4, 0, 0, 0, -1, "overpaid"),
        "x": (False, None, None, 0, 0, 1, 0, None, None), None: (False, None, None, 1, 0, 0, 1, None, None)}


def test_fulfilment_percentiles_interpolate(spark):
    when = dt.datetime(2024, 1, 9)
    orders = spark.createDataFrame(
        [("s", 20240105, False, when, 1.0, 2.0, None, 10.0), ("s", 20240131, True, None, 2.0, None, None, 20.0),
         ("s", 20240201, False, None, -1.0, None, None, None), (None, 20240105, False, None, 1.0, 1.0, 1.0, 1.0),
         ("s", None, False, None, 1.0, 1.0, 1.0, 1.0)],
        "store_sk string, order_date_key int, is_cancelled boolean, delivered_at timestamp, hours_to_payment double,"
        "hours_to_shipment double, hours_to_delivery double, total_hours double")
    stores = spark.createDataFrame([("s", "S1")], "store_sk string, store_id string")
    found = sorted(tuple(r) for r in R.fulfilment_times(orders, stores, calendar(spark)).collect())
    assert found == [("S1", "2024-01", 2, 1, 1, 1.5, 2.0, None, 19.0), ("S1", "2024-02", 1, 0, 0, -1.0, None, None, None)]


def test_cohorts_follow_customers_over_their_versions(spark):
    sales = spark.createDataFrame(
        [("a1", 20240105, "o1", Decimal(5)), ("a1", 20240105, "o1", Decimal(1)), ("a2", 20240801, "o2", Decimal(7)),
         ("b1", 20240331, "o3", None), ("c1", 20240401, "o4", Decimal(2)), (None, 20230101, "o5", Decimal(2)),
         ("c1", None, "o6", Decimal(2))],
        "customer_sk string, order_date_key int, order_id string, revenue decimal(12,2)")
    customers = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b1", "B"), ("c1", "C")], "customer_sk string, customer_id string")
    found = sorted(tuple(r) for r in R.cohort_retention(sales, customers, calendar(spark)).collect())
    assert found == [("Q1 2024", "Q1 2024", 0, 2, 2, 1.0, 2, 6), ("Q1 2024", "Q3 2024", 2, 2, 1, 0.5, 1, 7),
                     ("Q2 2024", "Q2 2024", 0, 1, 1, 1.0, 1, 2)]


def test_recency_by_group_compares_dates(spark):
    orders = spark.createDataFrame(
        [("old", dt.datetime(2025, 12, 18, 23, 59)), ("edge", dt.datetime(2025, 12, 19, 0, 0)), ("none", None),
         (None, dt.datetime(2025, 1, 1)), ("old", None)], "store_id string, ordered_at timestamp")
    found = Q.check_recency_by_group(orders, "ordered_at", "store_id", dt.date(2025, 12, 26)).collect()
    assert {tuple(r) for r in found} == {("old", dt.date(2025, 12, 18), dt.date(2025, 12, 19)),
                                         (None, dt.date(2025, 1, 1), dt.date(2025, 12, 19))}


def test_sums_around_price_changes(spark):
    """Made-up prices: 5 to 7 on 1 March, unchanged in April, none from 20 March 2025 on."""
    day = dt.datetime
    versions = [("p0", "p", day(2024, 1, 1), day(2024, 3, 1), Decimal(5), False), ("p1", "p", day(2024, 3, 1), day(2024, 4, 1), Decimal(7), False),
                ("p2", "p", day(2024, 4, 1), day(2025, 3, 20), Decimal(7), False), ("p3", "p", day(2025, 3, 20), None, None, True),
                ("q0", "q", day(2024, 1, 1), None, Decimal(1), False)]
    products = spark.createDataFrame(versions, "product_sk string, product_id string, valid_from timestamp, valid_to timestamp, "
                                               "selling_price decimal(12,2), is_deleted boolean")
    times = {"a": day(2023, 12, 1, 23, 59), "b": day(2023, 12, 2), "c": day(2024, 2, 29, 23), "d": day(2024, 3, 1), "e": day(2024, 5, 29, 23),
             "f": day(2024, 5, 30), "g": day(2024, 4, 4)}
    orders = spark.createDataFrame(list(times.items()), "order_id string, ordered_at timestamp")
    sales = spark.createDataFrame([("p0", o, 1, Decimal(10) ** i) for i, o in enumerate(times)] + [("p1", "g", None, None), ("q0", "c", 50, None)],
                                  "product_sk string, order_id string, quantity int, revenue decimal(12,2)")
    found = sorted(map(tuple, R.price_change_impact(products, sales, orders).collect()))
    assert found == [("p", day(2024, 3, 1), 5, 7, 2, 3, 110, 1011000, True), ("p", day(2025, 3, 20), 7, None, 0, 0, 0, 0, True)]


def test_products_bought_together(spark):
    orders = spark.createDataFrame([("1", False), ("2", False), ("3", True), ("4", False)], "order_id string, is_deleted boolean")
    items = spark.createDataFrame([("1", "b"), ("1", "a"), ("1", "a"), ("1", "c"), ("2", "a"), ("2", "b"), ("2", None), ("3", "a"),
                                   ("3", "c"), ("4", "c"), ("x", "a"), ("x", "b")], "order_id string, product_id string")
    found = sorted(map(tuple, R.bought_together(orders, items).collect()))
    assert found == [("a", "b", 2, 2, 2, 1.5), ("a", "c", 1, 2, 2, 0.75), ("b", "c", 1, 2, 2, 0.75)]
