"""The generic table operators applied to the warehouse's own tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.fields import json_text, parse_payload
from starmart.functions.keys import with_surrogate_key as _with_key
from starmart.operators import tables as TB
from starmart.plans.checks import ORDER_STATUSES
from starmart.plans.warehouse import Warehouse
from starmart.sources.lake import LAKE_COLUMNS, lake_state
from starmart.sources.tables import ENTITIES, ENTITY_KEYS, TableSet, raw_table_name


def _raw_union(tables: dict[str, DataFrame]) -> DataFrame:
    """Union of extract logs with key columns in entity order, then the rest."""
    unioned = TB.union_tables(tables)
    keys = [ENTITY_KEYS[e] for e in ENTITIES if raw_table_name(e) in tables]
    return unioned.select(*keys, *LAKE_COLUMNS, "source_table")


def union_tables(spark: SparkSession, root: str) -> DataFrame:
    """All nine extract logs stacked by column name, tagged by source table."""
    t = TableSet(spark, root)
    return _raw_union({raw_table_name(e): t.raw(e) for e in ENTITIES})


def union_matching(spark: SparkSession, root: str, pattern: str = "RAW_%",
                   exclude: str = "raw_payment_methods") -> DataFrame:
    """Every table whose name matches ``pattern`` (ignoring case), stacked."""
    t = TableSet(spark, root)
    names = TB.matching_names(t.names, pattern, exclude)
    order = {raw_table_name(e): i for i, e in enumerate(ENTITIES)}
    names = sorted(names, key=lambda n: (order.get(n, len(order)), n))
    tables = {n: t[n] for n in names}
    if all(n in order for n in names):
        return _raw_union(tables)
    return TB.union_tables(tables)


def select_except(spark: SparkSession, root: str) -> DataFrame:
    return TB.select_except(Warehouse(spark, root).stg_customers, ["EMAIL", "Phone", "address"],
                            prefix="c_")


def blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return TB.blank_to_null(Warehouse(spark, root).stg_customers)


def pivot_table(spark: SparkSession, root: str) -> DataFrame:
    return TB.pivot_table(Warehouse(spark, root).stg_orders, ["store_id"], "status",
                          ORDER_STATUSES, prefix="status_")


def unpivot_table(spark: SparkSession, root: str) -> DataFrame:
    return TB.unpivot_table(Warehouse(spark, root).stg_customers, ["customer_id"],
                            ["segment", "tier", "city", "is_deleted"])


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return TB.value_frequencies(Warehouse(spark, root).stg_payments, "currency")


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return TB.histogram(Warehouse(spark, root).stg_order_items, "unit_price", 0, 100000, 20)


def with_surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    keyed = _with_key(Warehouse(spark, root).stg_order_items, "line_key",
                      ["order_id", "product_id", "quantity"])
    return keyed.select("order_item_id", "line_key")


def with_safe_measures(spark: SparkSession, root: str) -> DataFrame:
    out = TB.with_safe_measures(
        Warehouse(spark, root).stg_orders,
        sums={"gross_amount": ["total_amount", "discount_amount"]},
        differences={"net_check": ["total_amount", "discount_amount"]},
        ratios={"discount_share": ("discount_amount", "gross_amount")},
        types={"gross_amount": "decimal(13,2)", "net_check": "decimal(13,2)"})
    return out.select("order_id", "gross_amount", "net_check", "discount_share")


def url_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return TB.url_breakdown(TableSet(spark, root)["pages"], "url", "utm_source")


def _coordinates(lake: DataFrame, key: str, prefix: str) -> DataFrame:
    v = parse_payload("raw_data")
    return (lake.select(F.col(key).alias(f"{prefix}_key"), v.alias("_v"))
            .select(f"{prefix}_key",
                    json_text(F.col("_v"), "latitude").try_cast("double").alias(f"{prefix}_lat"),
                    json_text(F.col("_v"), "longitude").try_cast("double").alias(f"{prefix}_lon"))
            .where(F.col(f"{prefix}_lat").isNotNull() & F.col(f"{prefix}_lon").isNotNull()))


def pair_distances(spark: SparkSession, root: str, unit: str = "km") -> DataFrame:
    """Distance from each order's customer to its store."""
    w = Warehouse(spark, root)
    customers = _coordinates(lake_state(w.tables.raw("customers"), "id"), "id", "c")
    stores = _coordinates(lake_state(w.tables.raw("stores"), "store_id"), "store_id", "s")
    orders = (w.stg_orders.select("order_id", "customer_id", "store_id")
              .join(customers, F.col("customer_id") == F.col("c_key"), "inner")
              .join(stores, F.col("store_id") == F.col("s_key"), "inner"))
    return TB.pair_distances(orders, ("c_lat", "c_lon"), ("s_lat", "s_lon"), unit).select(
        "order_id", "customer_id", "store_id", "distance")
