"""Facts: sales lines, payments and their quarantine, daily stock, order lifecycle."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.functions.measures import hours_between
from starmart.operators.dimensions import DEFAULT_CALENDAR, Calendar
from starmart.operators.joins import (current_version_join, date_key, lookup_keys,
                                      point_in_time_join)
from starmart.operators.staging import active_orders

SALES_COLUMNS = [
    "sales_sk", "customer_sk", "product_sk", "store_sk", "employee_sk", "order_date_key",
    "order_id", "order_item_id", "quantity", "unit_price", "discount_pct",
    "discount_amount", "revenue", "gross_profit", "order_status",
]


def fct_sales(orders: DataFrame, items: DataFrame, dim_customer: DataFrame,
              dim_product: DataFrame, dim_store: DataFrame, dim_employee: DataFrame,
              calendar: Calendar = DEFAULT_CALENDAR, columns: list[str] | None = None,
              discount_unit: int = 100) -> DataFrame:
    """One row per line of an active order.

    Customer and product are the versions valid at the order time. Revenue is
    the line total; ``discount_amount`` is per unit (price x discount / ``discount_unit``,
    100 for percent and 1 for fractions);
    ``gross_profit`` = line total - as-of cost x quantity. Lines of cancelled
    or unknown orders drop out. With ``columns`` only these are returned, and
    dimensions that none of them needs are not read: each line has at most one
    match, so leaving a lookup out changes no row.
    """
    wanted = set(columns or SALES_COLUMNS)
    head = active_orders(orders).select(
        "order_id", "customer_id", "store_id", "employee_id", "ordered_at",
        F.col("status").alias("order_status"))
    lines = items.select("order_item_id", "order_id", "product_id", "quantity", "unit_price",
                         "discount_pct", "line_total").join(head, on="order_id", how="inner")
    if "customer_sk" in wanted:
        lines = point_in_time_join(lines, dim_customer, "customer_id", "ordered_at", ["customer_sk"])
    if wanted & {"product_sk", "gross_profit"}:
        lines = point_in_time_join(lines, dim_product, "product_id", "ordered_at",
                                   ["product_sk", F.col("cost_price").alias("_cost")])
    if "store_sk" in wanted:
        lines = lookup_keys(lines, dim_store, "store_id", ["store_sk"])
    if "employee_sk" in wanted:
        lines = lookup_keys(lines, dim_employee, "employee_id", ["employee_sk"])
    made = {
        "sales_sk": surrogate_key("order_item_id"),
        "order_date_key": date_key("ordered_at", calendar.start, calendar.end),
        "discount_amount": F.round(F.col("unit_price") * F.col("discount_pct") / F.lit(discount_unit), 2).cast("decimal(12,2)"),
        "revenue": F.col("line_total"),
        "gross_profit": (F.col("line_total") - F.col("_cost") * F.col("quantity")).cast("decimal(18,2)"),
    }
    return lines.select(*[made.get(c, F.col(c)).alias(c) for c in SALES_COLUMNS if c in wanted])


def fct_payments(payments: DataFrame, dim_payment_method: DataFrame, orders: DataFrame,
                 dim_store: DataFrame, calendar: Calendar = DEFAULT_CALENDAR,
                 columns: list[str] | None = None) -> DataFrame:
    """Valid payments with method, payment date and store keys and a refund flag.

    The store comes through the payment's order (cancelled orders included);
    a payment is never dropped for a missing order, store or method. With
    ``columns`` only these are returned and lookups that none needs are left out.
    """
    out = payments.where(F.col("payment_flag") == "valid")
    if columns is None or "payment_method_sk" in columns:
        out = lookup_keys(out, dim_payment_method, "payment_method_id", ["payment_method_sk"])
    else:
        out = out.withColumn("payment_method_sk", F.lit(None).cast("string"))
    if columns is None or "store_sk" in columns:
        order_store = (orders.select("order_id", F.col("store_id").alias("_order_store"))
                       .join(dim_store.select(F.col("store_id").alias("_order_store"), "store_sk"),
                             on="_order_store", how="inner")
                       .select("order_id", "store_sk"))
        out = lookup_keys(out, order_store, "order_id", ["store_sk"])
    else:
        out = out.withColumn("store_sk", F.lit(None).cast("string"))
    out = out.select(
        surrogate_key("payment_id").alias("payment_sk"), "payment_method_sk",
        date_key("paid_at", calendar.start, calendar.end).alias("payment_date_key"),
        "store_sk", "payment_id", "order_id", "customer_id", "amount_paid", "currency",
        "payment_status", "payment_type",
        F.coalesce(F.col("amount_paid") < 0, F.lit(False)).alias("is_refund"),
        "paid_at",
    )
    return out.select(*columns) if columns else out


def flagged_payments(payments: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Quarantine: payments not classified valid, with type and flag time."""
    return payments.where(F.col("payment_flag") != "valid").select(
        "payment_id", "order_id", "customer_id", "payment_method_id", "amount_paid",
        "currency", "payment_status", "payment_type", "reference", "paid_at",
        F.col("payment_flag").alias("anomaly_type"), "updated_at",
        F.lit(as_of).cast("timestamp").alias("flagged_at"),
    )


def signed_quantity(signs: dict[str, int] | None = None, default_sign: int = 1):
    """Quantity signed by movement type (exact text).

    By default ``OUT`` subtracts and every other type, NULL included, adds.
    ``signs`` maps types to +1, -1 or 0 for other conventions.
    """
    signs = signs or {"OUT": -1}
    mt, q = F.col("movement_type"), F.col("quantity").cast("bigint")
    expr = None
    for kind, sign in signs.items():
        expr = (F.when(mt == kind, q * sign) if expr is None
                else expr.when(mt == kind, q * sign))
    return expr.otherwise(q * default_sign)


def daily_net_movement(movements: DataFrame, signs: dict[str, int] | None = None,
                       default_sign: int = 1) -> DataFrame:
    """Signed net units and movement count per product, store and UTC day.

    A hash aggregate with map-side partial sums, so a hot product-store pair
    shuffles one partial row per task instead of all its movements.
    """
    return (movements
            .groupBy("product_id", "store_id", F.to_date("moved_at").alias("movement_date"))
            .agg(F.sum(signed_quantity(signs, default_sign)).alias("net_units"),
                 F.count(F.lit(1)).alias("movements")))


def stock_cover_days(movements: DataFrame, as_of: dt.date, calendar: Calendar = DEFAULT_CALENDAR,
                     days: int = 30) -> DataFrame:
    """Per product and store ever moved: stock on ``as_of``, recent outflow, days of cover.

    The stock is that of the daily snapshot (net movements since the calendar
    starts), summed directly instead of building the daily grid. Outflow counts
    movements typed exactly ``OUT`` in the last ``days`` days; cover is NULL
    without any.
    """
    day = F.to_date("moved_at")
    counted = day.between(F.lit(calendar.start), F.lit(as_of))
    recent = day.between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)) & (F.col("movement_type") == "OUT")
    pairs = movements.groupBy("product_id", "store_id").agg(
        F.coalesce(F.sum(F.when(counted, signed_quantity(None, 1))), F.lit(0)).cast("bigint").alias("end_of_day_stock"),
        F.coalesce(F.sum(F.when(recent, F.col("quantity"))), F.lit(0)).cast("bigint").alias("outflow_30d"))
    cover = F.col("end_of_day_stock") / (F.col("outflow_30d").cast("double") / F.lit(float(days)))
    return pairs.withColumn("cover_days", F.when(F.col("outflow_30d") > 0, cover))


CHUNK_DAYS = 32  # the grid looks up calendar days in chunks of this many


def calendar_days(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """The calendar's days, numbered from 0 and grouped into chunks, with their
    date, their key and the key as 8 lowercase hex digits. The latest comes first:
    a hash join meets rows of one key in reverse, and days in order compress better."""
    days = spark.range(calendar.days - 1, -1, -1, numPartitions=1).select(F.col("id").cast("int").alias("day_no"))
    return (days.withColumn("snapshot_date", F.date_add(F.lit(calendar.start), F.col("day_no")))
            .withColumn("snapshot_date_key", date_key("snapshot_date", calendar.start, calendar.end))
            .withColumn("day_hex", F.lower(F.lpad(F.hex("snapshot_date_key"), 8, "0")))
            .withColumn("chunk", chunk_of("day_no")))


def chunk_of(day_no: Column | str) -> Column:
    return F.floor((F.col(day_no) if isinstance(day_no, str) else day_no) / CHUNK_DAYS).cast("int")


def pair_day_key(pair_hex, day_hex):
    """32-hex key of a (product, store, day): 24 hex digits of the pair's MD5
    (computed once per pair) followed by the day as 8 hex digits.

    Depends only on the three values and is distinct per row; the pair part
    repeats within a pair, so the column compresses well in the very large
    daily grid, and no hash is computed per grid row.
    """
    return F.concat(pair_hex, day_hex)


def grid_tasks(spark) -> int:
    """Tasks that expand the daily grid.

    The per-pair rows are few and small, so adaptive execution would merge
    their shuffle partitions into very few tasks, leaving a handful of tasks
    to generate, sort and write the whole grid. An explicit count different
    from the shuffle default keeps the expansion spread: four tasks per
    shuffle partition.
    """
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def fct_inventory_daily(movements: DataFrame, dim_product: DataFrame, dim_store: DataFrame,
                        calendar: Calendar = DEFAULT_CALENDAR,
                        signs: dict[str, int] | None = None, default_sign: int = 1,
                        partitions: int | None = None, opening_balance: bool = False) -> DataFrame:
    """Every product-store pair ever moved, on every calendar day.

    ``units_moved`` is the signed net of the day (0 on quiet days) and
    ``end_of_day_stock`` the running sum from the calendar's first day, so
    movements outside the calendar count nowhere; with ``opening_balance``
    the net of all movements before the calendar starts is the opening
    stock. The product key is the product's current version.

    Plan: movements are summed per pair and day (map-side partial
    aggregation), and running sums are taken over these few rows. Each gives one
    stretch of days with the same stock; a pair's stretches, at most one per
    calendar day, travel as one array. Dimension keys and the pair's hash are
    attached to the per-pair rows, which are then spread over ``partitions`` tasks.
    There each stretch meets its days in the broadcast calendar, a chunk at a time.
    The dense grid is neither shuffled nor sorted.
    """
    start, end = calendar.start, calendar.end
    day = F.to_date("moved_at")
    in_calendar = F.coalesce(day.between(F.lit(start), F.lit(end)), F.lit(False))
    counted = in_calendar | (day < F.lit(start)) if opening_balance else in_calendar
    zero = F.lit(0).cast("bigint")
    # Movements outside the calendar share the place before its first day.
    daily = (movements
             .select("product_id", "store_id", F.when(in_calendar, F.date_diff(day, F.lit(start))).otherwise(-1).alias("at"),
                     F.when(counted, signed_quantity(signs, default_sign)).alias("u"))
             .groupBy("product_id", "store_id", "at").agg(F.coalesce(F.sum("u"), zero).alias("u")))
    pair = Window.partitionBy("product_id", "store_id").orderBy("at")
    stretches = daily.select(
        "product_id", "store_id", "at", F.when(F.col("at") >= 0, F.col("u")).otherwise(zero).alias("moved"),
        F.sum("u").over(pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("stock"),
        F.lead("at", 1, calendar.days).over(pair).alias("until"))
    per_pair = (stretches.groupBy("product_id", "store_id")
                .agg(F.sort_array(F.collect_list(F.struct("at", "moved", "stock", "until"))).alias("stretches"))
                .withColumn("pair_hex", F.substring(surrogate_key("product_id", "store_id"), 1, 24)))
    per_pair = current_version_join(per_pair, dim_product, "product_id", ["product_sk"])
    per_pair = lookup_keys(per_pair, dim_store, "store_id", ["store_sk"])

    n = partitions or grid_tasks(per_pair.sparkSession)
    # A pair's first stretch also covers the quiet days before it.
    parts = (per_pair.repartition(n, "product_id", "store_id")
             .select("product_id", "store_id", "pair_hex", "product_sk", "store_sk", F.posexplode("stretches").alias("nth", "s"))
             .withColumn("since", F.when(F.col("nth") == 0, 0).otherwise(F.col("s.at")))
             .where(F.col("since") < F.col("s.until"))
             .withColumn("chunk", F.explode(F.sequence(chunk_of("since"), chunk_of(F.col("s.until") - 1)))))
    day_no = F.col("day_no")
    grid = (parts.join(F.broadcast(calendar_days(per_pair.sparkSession, calendar)), "chunk")
            .where((day_no >= F.col("since")) & (day_no < F.col("s.until"))))
    return grid.select(
        pair_day_key(F.col("pair_hex"), F.col("day_hex")).alias("inventory_daily_sk"),
        "product_sk", "store_sk", "snapshot_date_key", "product_id", "store_id", "snapshot_date",
        F.when(day_no == F.col("s.at"), F.col("s.moved")).otherwise(zero).alias("units_moved"),
        F.when(day_no >= F.col("s.at"), F.col("s.stock")).otherwise(zero).alias("end_of_day_stock"),
    )


def fct_order_lifecycle(orders: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                        calendar: Calendar = DEFAULT_CALENDAR, columns: list[str] | None = None) -> DataFrame:
    """One row per order (cancelled included) with milestones and durations.

    The customer is its current version. Durations are exact hours rounded
    half away from zero to one place; NULL when either time is missing and
    negative when milestones run backwards. With ``columns`` only these are
    returned, and customers are not read unless their key is among them.
    """
    start, end = calendar.start, calendar.end
    if columns is None or "customer_sk" in columns:
        out = current_version_join(orders, dim_customer, "customer_id", ["customer_sk"])
    else:
        out = orders.withColumn("customer_sk", F.lit(None).cast("string"))
    out = lookup_keys(out, dim_store, "store_id", ["store_sk"])
    out = out.select(
        surrogate_key("order_id").alias("lifecycle_sk"), "customer_sk", "store_sk",
        date_key("ordered_at", start, end).alias("order_date_key"),
        date_key("paid_at", start, end).alias("paid_date_key"),
        date_key("shipped_at", start, end).alias("shipped_date_key"),
        date_key("delivered_at", start, end).alias("delivered_date_key"),
        "order_id", "ordered_at", "paid_at", "shipped_at", "delivered_at", "cancelled_at",
        "status", F.col("is_deleted").alias("is_cancelled"),
        hours_between(F.col("ordered_at"), F.col("paid_at")).alias("hours_to_payment"),
        hours_between(F.col("paid_at"), F.col("shipped_at")).alias("hours_to_shipment"),
        hours_between(F.col("shipped_at"), F.col("delivered_at")).alias("hours_to_delivery"),
        hours_between(F.col("ordered_at"), F.col("delivered_at")).alias("total_hours"),
        "total_amount", "discount_amount",
    )
    return out.select(*columns) if columns else out
