"""Staging: typed fields from JSON payloads, defaults, and the payment flag."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import staging as S

EXTRACTED = dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)


def raw(spark, key, records):
    rows = [(r.get("id"), json.dumps(r), None, EXTRACTED + dt.timedelta(seconds=i))
            for i, r in enumerate(records)]
    return spark.createDataFrame(rows, f"{key} string, raw_data string, updated_at timestamp, "
                                       "_extracted_at timestamp")


def test_money_text_and_rounding(spark):
    # made-up order lines for the test; one quantity arrives as text
    items = raw(spark, "order_item_id", [
        {"id": "a", "quantity": "2", "unitPrice": 8659.995, "lineTotal": "1999.00"},
        {"id": "b", "quantity": 1, "unitPrice": -5619.995, "discountPct": None},
        {"id": "c", "quantity": 3, "unitPrice": 19.99, "discountPct": 12.5, "extra": {"x": 1}},
    ])
    out = {r.order_item_id: r for r in S.stg_order_items(items).collect()}
    assert out["a"].quantity == 2 and out["a"].unit_price == Decimal("8660.00")
    assert out["a"].line_total == Decimal("1999.00")
    assert out["b"].unit_price == Decimal("-5620.00")
    assert out["a"].discount_pct == Decimal("0") and out["b"].discount_pct == Decimal("0")
    assert out["c"].discount_pct == Decimal("12.5")


def test_booleans_times_and_text_kept(spark):
    # made-up customers for the test
    customers = raw(spark, "id", [
        {"id": "c1", "email": " A@x ", "isDeleted": "true", "updatedAt": "2024-01-01T10:00:00+01:00"},
        {"id": "c2", "isDeleted": None, "updatedAt": "2024-01-01T10:00:00Z"},
        {"id": "c3", "segment": "VIP"},
    ])
    out = {r.customer_id: r for r in S.stg_customers(customers).collect()}
    assert out["c1"].is_deleted is True and out["c2"].is_deleted is False
    assert out["c3"].is_deleted is False
    assert out["c1"].email == " A@x " and out["c3"].segment == "VIP"
    assert out["c1"].updated_at == dt.datetime(2024, 1, 1, 9, 0)
    assert out["c2"].updated_at == dt.datetime(2024, 1, 1, 10, 0)
    assert out["c3"].updated_at is None


def test_lake_state_keeps_last_pull(spark):
    orders = raw(spark, "order_id", [
        {"id": "o1", "status": "paid", "updatedAt": "2024-01-02T00:00:00Z"},
        {"id": "o1", "status": "pending", "updatedAt": "2024-01-01T00:00:00Z"},
    ])
    out = S.stg_orders(orders).collect()
    assert len(out) == 1 and out[0].status == "pending"


def test_cancelled_means_deleted(spark):
    orders = raw(spark, "order_id", [
        {"id": "o1", "status": "cancelled"},
        {"id": "o2", "status": "paid", "cancelledAt": "2024-01-01T00:00:00Z"},
    ])
    out = {r.order_id: r.is_deleted for r in S.stg_orders(orders).collect()}
    assert out == {"o1": False, "o2": True}


@pytest.mark.parametrize("amount,status,flag", [
    (0, "paid", "zero_amount"), (-5, "paid", "unexplained_negative"), (-5, "refund", "valid"),
    (-5, None, "valid"), (None, "paid", "valid"), (-5, "Refund", "unexplained_negative"),
    (10, "failed", "valid"),
])
def test_payment_flags(spark, amount, status, flag):
    payments = raw(spark, "payment_id", [{"id": "p", "amountPaid": amount, "status": status}])
    assert S.stg_payments(payments).collect()[0].payment_flag == flag


def test_strict_fails_and_lenient_drops(spark):
    items = raw(spark, "order_item_id", [{"id": "a", "quantity": "two"}, {"id": "b", "quantity": 2.5},
                                         {"id": "c", "quantity": 4}])
    with pytest.raises(Exception):
        S.stg_order_items(items).collect()
    kept = [r.order_item_id for r in S.stg_order_items(items, strict=False).collect()]
    assert kept == ["c"]


def test_snake_case_payloads(spark):
    # made-up snake_case order lines and payments for the test
    items = raw(spark, "order_item_id", [
        {"order_item_id": "i1", "order_id": "o1", "quantity": 2, "unit_price": "10.005", "discount_pct": 0.125},
    ]).withColumn("order_item_id", F.lit("i1"))
    row = S.stage_json(items, S.SNAKE_FIELDS["order_items"]).collect()[0]
    assert (row.order_item_id, row.quantity, row.unit_price, row.discount_pct) == (
        "i1", 2, Decimal("10.01"), Decimal("0.1250"))
    payments = raw(spark, "payment_id", [{"payment_id": "p1", "amount_paid": -3, "status": "refund"}])
    staged = S.classify_payments(S.stage_json(payments, S.SNAKE_FIELDS["payments"]))
    assert staged.collect()[0].payment_flag == "valid"
