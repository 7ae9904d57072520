"""The warehouse's checks, applied to its own tables.

Each job takes a session and the folder of raw tables and returns the
violating rows of one check (or, for the suites, one row per declared test).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.operators.staging import PAYMENT_FLAGS, stg_products
from starmart.operators.history import PRODUCT_HISTORY_COLUMNS, scd2_from_log as _from_log
from starmart.plans.warehouse import DEFAULT_AS_OF, Warehouse
from starmart.sources.tables import ENTITIES, TableSet

SEGMENTS = ["retail", "wholesale", "vip", "online", "corporate"]
ORDER_STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled"]
MOVEMENT_TYPES_OUTSIDE_MODEL = ["RETURN", "TRANSFER"]
OPEN_END = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)

T = Q.ColumnTest

# Declared tests on staged entities (25).
STAGING_TESTS = [
    T("stg_customers", "customer_id", "not_null"), T("stg_customers", "customer_id", "unique"),
    T("stg_customers", "email", "not_null"),
    T("stg_customers", "segment", "not_null"),
    T("stg_customers", "segment", "accepted_values", tuple(SEGMENTS)),
    T("stg_products", "product_id", "not_null"), T("stg_products", "product_id", "unique"),
    T("stg_products", "selling_price", "not_null"),
    T("stg_orders", "order_id", "not_null"), T("stg_orders", "order_id", "unique"),
    T("stg_orders", "status", "accepted_values", tuple(ORDER_STATUSES)),
    T("stg_payments", "payment_id", "not_null"), T("stg_payments", "payment_id", "unique"),
    T("stg_payments", "payment_flag", "not_null"),
    T("stg_payments", "payment_flag", "accepted_values", PAYMENT_FLAGS),
    T("stg_order_items", "order_item_id", "not_null"), T("stg_order_items", "order_item_id", "unique"),
    T("stg_stores", "store_id", "not_null"), T("stg_stores", "store_id", "unique"),
    T("stg_employees", "employee_id", "not_null"), T("stg_employees", "employee_id", "unique"),
    T("stg_inventory_movements", "movement_id", "not_null"),
    T("stg_inventory_movements", "movement_id", "unique"),
    T("stg_payment_methods", "payment_method_id", "not_null"),
    T("stg_payment_methods", "payment_method_id", "unique"),
]


def _nn_unique(model, column):
    return [T(model, column, "not_null"), T(model, column, "unique")]


def _rel(model, column, parent, field):
    return T(model, column, "relationships", parent=parent, parent_field=field)


# Declared tests on marts (43).
MART_TESTS = (
    _nn_unique("dim_date", "date_key") + _nn_unique("dim_date", "calendar_date")
    + _nn_unique("dim_customer", "customer_sk") + _nn_unique("dim_product", "product_sk")
    + _nn_unique("dim_store", "store_sk") + _nn_unique("dim_employee", "employee_sk")
    + _nn_unique("dim_payment_method", "payment_method_sk") + _nn_unique("dim_store", "store_id")
    + _nn_unique("fct_sales", "sales_sk") + _nn_unique("fct_payments", "payment_sk")
    + _nn_unique("fct_inventory_daily", "inventory_daily_sk")
    + _nn_unique("fct_order_lifecycle", "lifecycle_sk") + _nn_unique("fct_order_lifecycle", "order_id")
    + _nn_unique("flagged_payments", "payment_id")
    + [T("dim_customer", "customer_id", "not_null"), T("dim_product", "product_id", "not_null")]
    + [T("fct_sales", c, "not_null") for c in
       ("customer_sk", "product_sk", "store_sk", "order_date_key", "revenue")]
    + [_rel("fct_sales", "customer_sk", "dim_customer", "customer_sk"),
       _rel("fct_sales", "product_sk", "dim_product", "product_sk"),
       _rel("fct_sales", "store_sk", "dim_store", "store_sk"),
       _rel("fct_sales", "order_date_key", "dim_date", "date_key"),
       _rel("fct_payments", "payment_method_sk", "dim_payment_method", "payment_method_sk"),
       _rel("fct_inventory_daily", "product_sk", "dim_product", "product_sk"),
       _rel("fct_inventory_daily", "store_sk", "dim_store", "store_sk"),
       _rel("fct_order_lifecycle", "customer_sk", "dim_customer", "customer_sk")]
)


def _stg_models(w: Warehouse) -> dict[str, DataFrame]:
    return {f"stg_{e}": w.staged(e) for e in ENTITIES}


def _mart_models(w: Warehouse) -> dict[str, DataFrame]:
    return w.materialize(Warehouse.MARTS)


def _check_inputs(spark: SparkSession, root: str) -> Warehouse:
    """Tables for a single check, built lazily (the check is their only reader)."""
    return Warehouse(spark, root, persist=False)


# generic checks applied ---------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null(_check_inputs(spark, root).stg_customers, "email", ["customer_id", "email"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(_check_inputs(spark, root).stg_customers, "email")


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_values(_check_inputs(spark, root).stg_customers, "segment", SEGMENTS)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    w = _check_inputs(spark, root)
    return Q.check_relationships(w.stg_orders, "customer_id", w.stg_customers, "customer_id",
                                 keep=["order_id", "customer_id"])


def check_relationships_where(spark: SparkSession, root: str) -> DataFrame:
    w = _check_inputs(spark, root)
    return Q.check_relationships_where(
        w.stg_order_items, "order_id", w.stg_orders, "order_id",
        child_where=F.col("line_total").isNotNull(), parent_where=~F.col("is_deleted"),
        keep=["order_item_id", "order_id"])


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique_combination(_check_inputs(spark, root).stg_order_items,
                                      ["order_id", "product_id"])


def check_equal_rowcount(spark: SparkSession, root: str) -> DataFrame:
    w = _check_inputs(spark, root)
    return Q.check_equal_rowcount(w.sales("order_id"), w.stg_order_items)


def check_fewer_rows(spark: SparkSession, root: str) -> DataFrame:
    w = _check_inputs(spark, root)
    return Q.check_fewer_rows(w.sales("order_id"), w.stg_order_items)


def check_equality(spark: SparkSession, root: str) -> DataFrame:
    """Product history replayed in arrival order against the one-pass backfill."""
    w = _check_inputs(spark, root)
    backfill = _from_log(stg_products(w.tables.raw("products"), current=False), "product_id",
                         PRODUCT_HISTORY_COLUMNS)
    cols = ["product_id", "valid_from", "valid_to", "selling_price", "cost_price"]
    return Q.check_equality(w.snap_products, backfill, cols)


def check_cardinality_equality(spark: SparkSession, root: str) -> DataFrame:
    w = _check_inputs(spark, root)
    return Q.check_cardinality_equality(w.stg_order_items, "order_id", w.sales("order_id"), "order_id")


def check_at_least_one(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_at_least_one(_check_inputs(spark, root).stg_orders, "employee_id", ["store_id"])


def check_not_constant(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_constant(_check_inputs(spark, root).stg_orders, "status", ["store_id"])


def check_not_empty_string(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_empty_string(_check_inputs(spark, root).stg_customers,
                                    ["first_name", "last_name", "email"], ["customer_id"])


def check_recency(spark: SparkSession, root: str, as_of: dt.datetime = DEFAULT_AS_OF,
                  hours: int = 24) -> DataFrame:
    tables = TableSet(spark, root)
    latest = Q.latest_times({e: tables.raw(e) for e in ENTITIES}, "_extracted_at")
    return Q.check_recency(latest, as_of, hours)


def check_not_null_proportion(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_null_proportion(_check_inputs(spark, root).stg_customers, "tier",
                                       at_least=0.9, by=["segment"])


def check_not_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_accepted_values(_check_inputs(spark, root).stg_inventory_movements,
                                       "movement_type", MOVEMENT_TYPES_OUTSIDE_MODEL)


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_accepted_range(_check_inputs(spark, root).stg_order_items, "quantity", 1, 1000,
                                  keep=["order_item_id", "quantity"])


def line_total_matches():
    """Line total = quantity x price x (1 - percent / 100), to the cent."""
    exact = (F.col("quantity") * F.col("unit_price")
             * (F.lit(1) - F.col("discount_pct") * F.lit(0.01).cast("decimal(2,2)")))
    return F.col("line_total") == F.round(exact, 2)


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_expression(_check_inputs(spark, root).stg_order_items, line_total_matches(),
                              keep=["order_item_id", "quantity", "unit_price", "discount_pct",
                                    "line_total"])


def check_exclusive_ranges(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_exclusive_ranges(_check_inputs(spark, root).dim_customer, "valid_from", "valid_to",
                                    ["customer_id"], gaps="not_allowed", zero_length=False,
                                    open_upper=OPEN_END,
                                    keep=["customer_id", "valid_from", "valid_to"])


def check_sequential(spark: SparkSession, root: str) -> DataFrame:
    pages = TableSet(spark, root)["api_pages"].withColumn("_pull_date", F.to_date("fetched_at"))
    return Q.check_sequential(pages, "page_no", 1, by=["entity", "_pull_date"], order="fetched_at",
                              keep=["page_id", "entity", "page_no", "previous_page_no"])


# business rules -----------------------------------------------------------

def check_revenue_positive(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_revenue_positive(_check_inputs(spark, root).sales("order_item_id", "revenue"))


def check_milestone_order(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_milestone_order(_check_inputs(spark, root).fct_order_lifecycle)


def check_negative_stock(spark: SparkSession, root: str, after_first_inflow: bool = True) -> DataFrame:
    return Q.check_negative_stock(_check_inputs(spark, root).fct_inventory_daily, after_first_inflow)


# suites -------------------------------------------------------------------

def staging_schema_tests(spark: SparkSession, root: str) -> DataFrame:
    return Q.schema_test_counts(_stg_models(Warehouse(spark, root)), STAGING_TESTS)


def mart_schema_tests(spark: SparkSession, root: str) -> DataFrame:
    return Q.schema_test_counts(_mart_models(Warehouse(spark, root)), MART_TESTS)


RULES = {
    "check_revenue_positive": lambda w: Q.check_revenue_positive(w.fct_sales),
    "check_milestone_order": lambda w: Q.check_milestone_order(w.fct_order_lifecycle),
    "check_negative_stock": lambda w: Q.check_negative_stock(w.fct_inventory_daily, True),
}


def warehouse_checks(w: Warehouse, thresholds: dict | None = None) -> DataFrame:
    """Every declared test and business rule of a warehouse run, with status."""
    counts = Q.schema_test_counts(_stg_models(w), STAGING_TESTS).unionByName(
        Q.schema_test_counts(_mart_models(w), MART_TESTS))
    for name, rule in RULES.items():
        counts = counts.unionByName(rule(w).agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("rule").alias("model"), F.lit(None).cast("string").alias("column_name"),
            F.lit(name).alias("test"), "failures"))
    return Q.quality_summary(counts, thresholds)


def quality_summary(spark: SparkSession, root: str, thresholds: dict | None = None,
                    fail_on_error: bool = True) -> DataFrame:
    """Write the summary of all checks, then fail on an error status by default.

    The summary is published either way, so a failed gate can be inspected; the daily batch (:func:`starmart.plans.batch.build_warehouse`)
    runs the gate.
    """
    w = Warehouse(spark, root)
    w.publish_staging()
    summary = w.store.publish("quality_summary", warehouse_checks(w, thresholds))
    return Q.enforce(summary) if fail_on_error else summary
