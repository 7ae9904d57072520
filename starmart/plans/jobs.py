"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw tables under ``root`` (one Parquet dataset per table)
and returns its result as a DataFrame. Jobs whose output is a warehouse table
publish it first (see :class:`starmart.sources.sinks.TableStore`) and return
the published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import audit as A
from starmart.operators import facts as FX
from starmart.operators import forecast as FC
from starmart.operators import history as H
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.operators import restatements as RS
from starmart.operators import staging as S
from starmart.operators import stock as ST
from starmart.plans.warehouse import Warehouse
from starmart.sources.lake import lake_state as _lake_state
from starmart.sources.tables import ENTITIES, TableSet


# staging -----------------------------------------------------------------

def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_customers


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_products


def stg_stores(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_stores


def stg_employees(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_employees


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_order_items


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_payments


def stg_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_inventory_movements


def stg_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).stg_payment_methods


def classify_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment flag of every current payment."""
    return Warehouse(spark, root).stg_payments.select(
        "payment_id", "amount_paid", "payment_status", "payment_flag")


def lake_state(spark: SparkSession, root: str) -> DataFrame:
    """Current lake table of the stock-movement log."""
    return _lake_state(TableSet(spark, root).raw("inventory_movements"), "movement_id")


# history -----------------------------------------------------------------

def snap_customers(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"snap_customers"}).snap_customers


def snap_products(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"snap_products"}).snap_products


def scd2_apply(spark: SparkSession, root: str, cutoff: str = "2025-12-26 00:00:00") -> DataFrame:
    """Customer history up to ``cutoff`` advanced by the current lake state."""
    tables = TableSet(spark, root)
    log = tables.raw("customers")
    earlier = S.stg_customers(log.where(log["_extracted_at"] < cutoff), current=False)
    history = H.snapshot_history(earlier, "customer_id", H.CUSTOMER_HISTORY_COLUMNS)
    batch = S.stg_customers(log)
    return H.scd2_apply(history, batch, "customer_id", H.CUSTOMER_HISTORY_COLUMNS)


def scd2_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Product history backfilled from the whole change log in one pass."""
    log = S.stg_products(TableSet(spark, root).raw("products"), current=False)
    return H.scd2_from_log(log, "product_id", H.PRODUCT_HISTORY_COLUMNS)


# dimensions and facts ----------------------------------------------------

def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_date


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_product


def dim_store(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_store


def dim_employee(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_employee


def dim_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist=False).dim_payment_method


def fct_sales(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"fct_sales"}).fct_sales


def fct_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"fct_payments"}).fct_payments


def flagged_payments(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"flagged_payments"}).flagged_payments


def fct_inventory_daily(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"fct_inventory_daily"}).fct_inventory_daily


def fct_order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root, persist={"fct_order_lifecycle"}).fct_order_lifecycle


def daily_net_movement(spark: SparkSession, root: str) -> DataFrame:
    from starmart.operators.facts import daily_net_movement as _daily
    return _daily(Warehouse(spark, root, persist=False).stg_inventory_movements)


def _report_inputs(spark: SparkSession, root: str) -> Warehouse:
    """Marts for a report, built lazily: a report is their only reader, so
    writing them first would cost a full write and re-read for nothing."""
    return Warehouse(spark, root, persist=False)


# reports -----------------------------------------------------------------

def revenue_by_store(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.revenue_by_store(w.sales("store_sk", "order_date_key", "order_id", "revenue"), w.dim_store, w.dim_date, w.as_of.date())


def revenue_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.revenue_by_store_month(w.sales("store_sk", "order_date_key", "order_id", "revenue"), w.dim_store, w.dim_date)


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return FX.stock_cover_days(w.stg_inventory_movements, w.as_of.date(), w.calendar)


def segment_breakdown(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.segment_breakdown(w.sales("customer_sk", "revenue"), w.dim_customer)


def payment_method_usage(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.payment_method_usage(w.payments("payment_method_sk", "amount_paid", "is_refund"), w.dim_payment_method)


def payment_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return R.payment_anomalies(_report_inputs(spark, root).flagged_payments)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.category_performance(w.sales("product_sk", "order_id", "quantity", "revenue", "gross_profit"), w.dim_product)


def product_pareto(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.product_pareto(w.sales("product_sk", "revenue"), w.dim_product)


def revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.revenue_trend(w.sales("store_sk", "order_date_key", "revenue"), w.dim_store, w.dim_date)


def revenue_by_calendar_part(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.revenue_by_calendar_part(w.sales("order_date_key", "order_id", "revenue"), w.dim_date)


def customer_behaviour(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.customer_behaviour(w.sales("customer_sk", "order_date_key", "order_id", "revenue"), w.dim_customer, w.dim_date)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.segment_migration(w.dim_customer, w.sales("customer_sk", "order_id", "revenue"), w.stg_orders)


def price_change_impact(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.price_change_impact(w.dim_product, w.sales("product_sk", "order_id", "quantity", "revenue"), w.stg_orders)


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.bought_together(w.stg_orders, w.stg_order_items)


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.top_sellers(w.sales("product_sk", "quantity", "revenue"), w.dim_product)


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.discount_impact(w.sales("product_sk", "quantity", "discount_pct", "revenue", "gross_profit"), w.dim_product)


def discontinued_prices(spark: SparkSession, root: str) -> DataFrame:
    return R.discontinued_prices(_report_inputs(spark, root).dim_product)


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.payment_mix(w.payments("payment_method_sk", "amount_paid", "is_refund"), w.dim_payment_method)


def anomaly_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.anomaly_rates(_report_inputs(spark, root).stg_payments)


def paid_without_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return R.paid_without_timestamp(_report_inputs(spark, root).stg_orders)


def approx_customer_reach(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.approx_customer_reach(w.sales("customer_sk", "store_sk", "order_date_key", "revenue"), w.dim_customer, w.dim_store, w.dim_date)


def reconcile_payments(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    payments = w.payments("order_id", "amount_paid", "currency", "payment_status", "is_refund")
    return R.reconcile_payments(w.stg_orders, payments, w.flagged_payments)


def fulfilment_times(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.fulfilment_times(w.fct_order_lifecycle, w.dim_store, w.dim_date)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.cohort_retention(w.sales("customer_sk", "order_date_key", "order_id", "revenue"), w.dim_customer, w.dim_date)


def silent_stores(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Stores whose latest order is more than ``days`` days old."""
    w = _report_inputs(spark, root)
    found = Q.check_recency_by_group(w.stg_orders, "ordered_at", "store_id", w.as_of.date(), days)
    return found.withColumnRenamed("latest_date", "latest_order_date")


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    tables = _report_inputs(spark, root).tables
    return RS.revenue_restatements(tables.raw("orders"), tables.raw("order_items"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the forecast table and returns it."""
    w = _report_inputs(spark, root)
    sales = w.sales("product_sk", "store_sk", "order_date_key", "quantity")
    return w.store.publish("demand_forecast", FC.demand_forecast(
        sales, w.dim_product, w.dim_store, w.dim_date, w.calendar.start, w.as_of.date()))


def reconcile_stock(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return ST.reconcile_stock(w.stg_orders, w.stg_order_items, w.stg_inventory_movements)


def stockouts(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return ST.stockouts(w.stg_inventory_movements, w.as_of.date(), w.calendar)


def store_scorecard(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    months = w.dim_date.select("year_month").distinct()
    return R.store_scorecard(
        w.sales("store_sk", "order_date_key", "revenue", "gross_profit"),
        w.payments("store_sk", "payment_date_key", "amount_paid", "currency", "is_refund"),
        w.lifecycle("store_sk", "order_date_key", "delivered_date_key"),
        ST.monthly_closing_stock(w.stg_inventory_movements, w.dim_store, months, w.calendar), w.dim_store, months)


def vip_candidates(spark: SparkSession, root: str) -> DataFrame:
    w = _report_inputs(spark, root)
    return R.vip_candidates(w.sales("customer_sk", "order_date_key", "order_id", "revenue"), w.dim_customer, w.as_of.date())


def field_changes(spark: SparkSession, root: str) -> DataFrame:
    tables = _report_inputs(spark, root).tables
    return A.field_changes({e: tables.raw(e) for e in ENTITIES})
