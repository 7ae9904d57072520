"""Business reports over the star schema.

Every report aggregates before it joins wherever the semantics allow, joins
the calendar by broadcast (its size is fixed by its date range) and leaves
other joins to adaptive execution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import rounded_ratio
from starmart.operators.ranking import competition_rank, running_totals
from starmart.operators.staging import active_orders

SUM_MONEY = "decimal(22,2)"


def _calendar(dim_date: DataFrame, *cols: str) -> DataFrame:
    return F.broadcast(dim_date.select(F.col("date_key").alias("order_date_key"), *cols))


def revenue_by_store(sales: DataFrame, dim_store: DataFrame, dim_date: DataFrame,
                     as_of: dt.date = dt.date(2025, 12, 26), days: int = 30) -> DataFrame:
    """Revenue and distinct orders per store name and city since ``as_of - days``.

    The date bound has no upper end. The bound is also applied to the sales
    date key itself so the fact scan skips row groups before it.
    """
    since = as_of - dt.timedelta(days=days)
    since_key = since.year * 10000 + since.month * 100 + since.day
    recent = sales.where(F.col("order_date_key") >= since_key)
    cal = _calendar(dim_date, "calendar_date").where(F.col("calendar_date") >= F.lit(since))
    joined = (recent.select("store_sk", "order_date_key", "order_id", "revenue")
              .join(cal, on="order_date_key", how="inner")
              .join(dim_store.select("store_sk", "store_name", "city"), on="store_sk", how="inner"))
    return (joined.groupBy("store_name", "city")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
                 F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), "store_name", "city"))


def revenue_by_store_month(sales: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and distinct orders per store and calendar month, months without sales included."""
    month = F.date_format("calendar_date", "yyyy-MM").alias("year_month")
    per_month = (sales.join(F.broadcast(dim_date.select(F.col("date_key").alias("order_date_key"), month)), "order_date_key")
                 .groupBy("store_sk", "year_month")
                 .agg(F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders")))
    months = dim_date.select(month).distinct().agg(F.sort_array(F.collect_list("year_month")).alias("months"))
    grid = (dim_store.crossJoin(F.broadcast(months))  # one row: the calendar's months
            .select("store_sk", "store_id", "store_name", "city", F.explode("months").alias("year_month")))
    return grid.join(per_month, ["store_sk", "year_month"], "left").select(
        "store_id", "store_name", "city", "year_month",
        F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("total_revenue"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("total_orders"))


def segment_breakdown(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customers, revenue and average line revenue per current segment."""
    current = dim_customer.where(F.col("is_current")).select("customer_sk", "customer_id", "segment")
    joined = sales.select("customer_sk", "revenue").join(current, on="customer_sk", how="inner")
    return (joined.groupBy("segment")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.sum("revenue").cast(SUM_MONEY).alias("total_revenue"),
                 rounded_ratio(F.sum("revenue"), F.count("revenue").cast("decimal(20,0)"), 2, "decimal(16,2)")
                 .alias("avg_order_value"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), "segment"))


def payment_method_usage(payments: DataFrame, dim_payment_method: DataFrame) -> DataFrame:
    """Payments, amount net of refunds and refunds per method name."""
    joined = payments.join(dim_payment_method.select("payment_method_sk", "method_name"),
                           on="payment_method_sk", how="inner")
    return (joined.groupBy("method_name")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("amount_paid").cast(SUM_MONEY).alias("total_amount"),
                 F.count_if(F.col("is_refund")).alias("refund_count"))
            .orderBy(F.col("total_amount").desc_nulls_last(), "method_name"))


def payment_anomalies(flagged: DataFrame) -> DataFrame:
    """Count and amount of quarantined payments per anomaly type."""
    return (flagged.groupBy("anomaly_type")
            .agg(F.count(F.lit(1)).alias("flagged_count"),
                 F.sum("amount_paid").cast(SUM_MONEY).alias("total_amount")))


def _sales_with_product(sales: DataFrame, dim_product: DataFrame, *cols: str) -> DataFrame:
    return sales.join(dim_product.select("product_sk", *cols), on="product_sk", how="inner")


def category_performance(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, orders, units, gross profit and profit share per category."""
    joined = _sales_with_product(sales, dim_product, "category")
    agg = (joined.groupBy("category")
           .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                F.count_distinct("order_id").alias("orders"),
                F.sum(F.col("quantity").cast("bigint")).alias("units"),
                F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit")))
    return agg.withColumn("margin_pct", rounded_ratio(F.col("gross_profit") * 100, F.col("revenue"), 2,
                                                      "decimal(12,2)"))


def product_pareto(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Products by revenue with cumulative revenue and cumulative share."""
    per_product = (_sales_with_product(sales, dim_product, "product_id")
                   .groupBy("product_id")
                   .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))
    order = [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()]
    ranked = running_totals(per_product, order, {"cumulative_revenue": F.col("revenue")},
                            row_number="revenue_rank")
    total = per_product.agg(F.sum("revenue").alias("_total"))
    out = ranked.crossJoin(F.broadcast(total))  # one-row total
    return out.select(
        "product_id", "revenue", "revenue_rank",
        F.col("cumulative_revenue").cast(SUM_MONEY).alias("cumulative_revenue"),
        F.when(F.col("_total") != 0,
               F.col("cumulative_revenue").cast("double") / F.col("_total").cast("double"))
        .alias("cumulative_share"))


def revenue_trend(sales: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Monthly revenue per city with the same month a year earlier and growth."""
    joined = (sales.select("store_sk", "order_date_key", "revenue")
              .join(_calendar(dim_date, "year", "month_number"), on="order_date_key", how="inner")
              .join(dim_store.select("store_sk", "city"), on="store_sk", how="inner"))
    monthly = (joined.groupBy("city", "year", "month_number")
               .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    w = Window.partitionBy("city", "month_number").orderBy("year")
    prev_year, prev_rev = F.lag("year").over(w), F.lag("revenue").over(w)
    with_prior = monthly.select(
        "*", F.when(prev_year == F.col("year") - 1, prev_rev).alias("prior_year_revenue"))
    growth = F.when(F.col("prior_year_revenue") != 0,
                    (F.col("revenue") - F.col("prior_year_revenue")).cast("double")
                    / F.col("prior_year_revenue").cast("double"))
    return with_prior.withColumn("yoy_growth", growth)


def revenue_by_calendar_part(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, orders and revenue per calendar day by weekday, day of month, month.

    An order has one date, so sales are summed by day first.
    """
    parts = {"weekday": "day_of_week", "day_of_month": "day_of_month", "month": "month_number"}
    cal = dim_date.select("date_key", "calendar_date", *parts.values())
    tagged = (sales.groupBy("order_date_key")
              .agg(F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))
              .join(F.broadcast(cal.withColumnRenamed("date_key", "order_date_key")),
                    on="order_date_key", how="inner"))
    stack = "stack(3, " + ", ".join(f"'{g}', {c}" for g, c in parts.items()) + ") as (grain, part)"
    sales_parts = (tagged.selectExpr("orders", "revenue", stack)
                   .groupBy("grain", "part")
                   .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                        F.sum("orders").alias("orders")))
    day_parts = (cal.selectExpr("calendar_date", stack)
                 .groupBy("grain", "part").agg(F.count_distinct("calendar_date").alias("days")))
    out = sales_parts.join(F.broadcast(day_parts), on=["grain", "part"], how="left")
    return out.select("grain", F.col("part").cast("int").alias("part"), "revenue", "orders",
                      "days", (F.col("revenue").cast("double") / F.col("days")).alias("revenue_per_day"))


def customer_behaviour(sales: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Orders per customer-quarter and true average order value by segment."""
    versions = dim_customer.select("customer_sk", "customer_id")
    current = dim_customer.where(F.col("is_current")).select("customer_id", "segment")
    base = (sales.where(F.col("customer_sk").isNotNull() & F.col("order_date_key").isNotNull())
            .select("customer_sk", "order_date_key", "order_id", "revenue")
            .join(_calendar(dim_date, "year", "quarter"), on="order_date_key", how="inner")
            .join(versions, on="customer_sk", how="inner")
            .join(current, on="customer_id", how="left"))
    per_quarter = (base.groupBy("segment", "customer_id", "year", "quarter")
                   .agg(F.count_distinct("order_id").alias("_orders"))
                   .groupBy("segment").agg(F.avg("_orders").alias("orders_per_customer_quarter")))
    per_segment = (base.groupBy("segment")
                   .agg(F.count_distinct("customer_id").alias("customers"),
                        F.count_distinct("order_id").alias("orders"),
                        F.sum("revenue").alias("_revenue")))
    out = per_segment.join(per_quarter, per_segment["segment"].eqNullSafe(per_quarter["segment"]),
                           "left").drop(per_quarter["segment"])
    aov = F.round(F.col("_revenue") / F.col("orders"), 2).cast("decimal(16,2)")
    return out.select("segment", "customers", "orders",
                      F.col("orders_per_customer_quarter").cast("double"),
                      aov.alias("avg_order_value"))


def sums_around(changes: DataFrame, events: DataFrame, key: str, measures: dict[str, str], days: int) -> DataFrame:
    """``changes`` (``key``, changed_at, ...) with sums of events in the ``days`` before and after each.

    Before a change lies ``[changed_at - days, changed_at)``, after it
    ``[changed_at, changed_at + days)``. ``events`` have ``key``, ``at`` and the
    columns of ``measures``, which names their result types; sums are called
    ``<measure>_before`` and ``<measure>_after`` and are 0 without events. Whole
    days inside a window come from day sums (at most one row per calendar day
    and key), and only the three boundary days are matched event by event, so a
    key with very many events never pairs all of them with every change.
    """
    band = F.expr(f"INTERVAL {int(days)} DAYS")
    keys = [key, "changed_at"]
    spans = (changes.select(*keys, (F.col("changed_at") - band).alias("_lo"), (F.col("changed_at") + band).alias("_hi"))
             .withColumns({"_lo_day": F.to_date("_lo"), "_c_day": F.to_date("changed_at"), "_hi_day": F.to_date("_hi")}))
    dated = events.select(key, "at", F.to_date("at").alias("day"), *measures)
    per_day = dated.groupBy(key, "day").agg(*[F.sum(m).alias(m) for m in measures])

    def totals(before, after):
        return [F.sum(F.when(side, F.col(m))).alias(f"{m}_{name}")
                for m in measures for name, side in (("before", before), ("after", after))]

    day, at, changed = F.col("day"), F.col("at"), F.col("changed_at")
    inside = (day > F.col("_lo_day")) & (day < F.col("_hi_day")) & (day != F.col("_c_day"))
    other = per_day.withColumnRenamed(key, "_key")
    whole = (spans.join(other, (F.col(key) == F.col("_key")) & inside).groupBy(*keys)
             .agg(*totals(day < F.col("_c_day"), day > F.col("_c_day"))))
    edges = spans.select(*keys, "_lo", "_hi", F.explode(F.array_distinct(F.array("_lo_day", "_c_day", "_hi_day"))).alias("day"))
    partial = (edges.join(dated, [key, "day"]).groupBy(*keys)
               .agg(*totals((at >= F.col("_lo")) & (at < changed), (at >= changed) & (at < F.col("_hi")))))
    names = {f"{m}_{side}": kind for m, kind in measures.items() for side in ("before", "after")}
    summed = whole.unionByName(partial).groupBy(*keys).agg(*[F.sum(n).alias(n) for n in names])
    return changes.join(summed, keys, "left").withColumns(
        {n: F.coalesce(F.col(n).cast(kind), F.lit(0).cast(kind)) for n, kind in names.items()})


def version_changes(versions: DataFrame, key: str, value: str) -> DataFrame:
    """Each version whose ``value`` differs from the previous one's: key, changed_at, old and new (null is a value)."""
    order = Window.partitionBy(key).orderBy("valid_from")
    return (versions.select(key, F.col("valid_from").alias("changed_at"), F.lag(value).over(order).alias("old"),
                            F.col(value).alias("new"), F.row_number().over(order).alias("_n"))
            .where((F.col("_n") > 1) & ~F.col("new").eqNullSafe(F.col("old"))).drop("_n"))


def segment_migration(dim_customer: DataFrame, sales: DataFrame, orders: DataFrame,
                      days: int = 90) -> DataFrame:
    """Segment changes with the customer's revenue in the ``days`` before and after them."""
    per_order = (sales.select("customer_sk", "order_id", "revenue")
                 .join(dim_customer.select("customer_sk", "customer_id"), on="customer_sk", how="inner")
                 .join(orders.select("order_id", F.col("ordered_at").alias("at")), on="order_id", how="inner"))
    changes = version_changes(dim_customer, "customer_id", "segment")
    return sums_around(changes, per_order, "customer_id", {"revenue": SUM_MONEY}, days).select(
        "customer_id", "changed_at", F.col("old").alias("from_segment"), F.col("new").alias("to_segment"),
        "revenue_before", "revenue_after")


def price_change_impact(dim_product: DataFrame, sales: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Changes of selling prices with the product's units and revenue in the ``days`` before and after them.

    A sale within reach of several changes counts for each. ``discontinued``
    tells whether the product is deleted by now.
    """
    sold = (sales.select("product_sk", "order_id", F.col("quantity").alias("units"), "revenue")
            .join(dim_product.select("product_sk", "product_id"), "product_sk")
            .join(orders.select("order_id", F.col("ordered_at").alias("at")), "order_id"))
    now = dim_product.where("valid_to is null").select("product_id", F.col("is_deleted").alias("discontinued"))
    changes = version_changes(dim_product, "product_id", "selling_price")
    return (sums_around(changes, sold, "product_id", {"units": "bigint", "revenue": SUM_MONEY}, days)
            .join(now, "product_id", "left")
            .select("product_id", "changed_at", F.col("old").alias("price_before"), F.col("new").alias("price_after"),
                    "units_before", "units_after", "revenue_before", "revenue_after", "discontinued"))


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (``lift``).

    An order that is not cancelled is a basket of its different products. Pairs
    are made inside each basket and counted before the shuffle, so a product
    on very many orders costs one row per task and partner.
    """
    lines = items.where("product_id is not null").join(active_orders(orders).select("order_id"), "order_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    partners = F.transform("products", lambda a, i: F.struct(a.alias("product_a"), F.slice("products", i + 2, F.size("products")).alias("others")))
    pairs = (baskets.select(F.inline(partners)).select("product_a", F.explode("others").alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count("*").alias("baskets"))
    counted = (pairs.join(held.select(F.col("product").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
               .join(held.select(F.col("product").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
               .crossJoin(F.broadcast(total)))  # one row
    lift = (F.col("orders_together") * F.col("baskets")).cast("double") / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def top_sellers(sales: DataFrame, dim_product: DataFrame, k: int = 20) -> DataFrame:
    """Products in the top ``k`` by units or by revenue, with both ranks."""
    per_product = (_sales_with_product(sales, dim_product, "product_id")
                   .groupBy("product_id")
                   .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"),
                        F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    ranked = competition_rank(per_product, "units", "units_rank")
    ranked = competition_rank(ranked, "revenue", "revenue_rank")
    return ranked.where((F.col("units_rank") <= k) | (F.col("revenue_rank") <= k)).select(
        "product_id", "units", "revenue", "units_rank", "revenue_rank")


def discount_band(pct):
    return (F.when(pct == 0, F.lit("none"))
            .when((pct > 0) & (pct <= 10), F.lit("low"))
            .when((pct > 10) & (pct <= 20), F.lit("mid"))
            .when(pct > 20, F.lit("high")))


def discount_impact(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Discount rate, volume, revenue and profit by category and discount band."""
    joined = _sales_with_product(sales, dim_product, "category")
    return (joined.withColumn("band", discount_band(F.col("discount_pct")))
            .groupBy("category", "band")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
                 F.avg(F.col("discount_pct").cast("double")).alias("avg_discount_pct")))


def discontinued_prices(dim_product: DataFrame) -> DataFrame:
    """Last active price and deletion time of products deleted now."""
    per_product = dim_product.groupBy("product_id").agg(
        F.max_by(F.struct("is_deleted", "product_name"), "valid_from").alias("_cur"),
        F.max_by(F.struct("valid_from", "selling_price", "cost_price"),
                 F.when(~F.col("is_deleted"), F.col("valid_from"))).alias("_active"),
        F.max(F.when(~F.col("is_deleted"), F.col("valid_from"))).alias("last_active_from"))
    deleted_now = per_product.where(F.col("_cur.is_deleted"))
    first_deleted = (dim_product.join(deleted_now.select("product_id", "last_active_from"),
                                      on="product_id", how="inner")
                     .where(F.col("last_active_from").isNull()
                            | (F.col("valid_from") > F.col("last_active_from")))
                     .groupBy("product_id").agg(F.min("valid_from").alias("deleted_from")))
    return deleted_now.join(first_deleted, on="product_id", how="left").select(
        "product_id", F.col("_cur.product_name").alias("product_name"), "deleted_from",
        "last_active_from",
        F.when(F.col("last_active_from").isNotNull(), F.col("_active.selling_price"))
        .alias("last_active_price"),
        F.when(F.col("last_active_from").isNotNull(), F.col("_active.cost_price"))
        .alias("last_active_cost"))


def payment_mix(payments: DataFrame, dim_payment_method: DataFrame) -> DataFrame:
    """Share of valid payments per method, digital flag and refund rate."""
    joined = payments.join(
        dim_payment_method.select("payment_method_sk", "payment_method_id", "method_name",
                                  "is_digital").withColumnRenamed("payment_method_id", "_pm_id"),
        on="payment_method_sk", how="inner")
    per_method = (joined.groupBy(F.col("_pm_id").alias("payment_method_id"), "method_name", "is_digital")
                  .agg(F.count(F.lit(1)).alias("payment_count"),
                       F.sum("amount_paid").cast(SUM_MONEY).alias("amount"),
                       F.count_if(F.col("is_refund")).alias("refund_count")))
    total = per_method.agg(F.sum("payment_count").alias("_all"))
    out = per_method.crossJoin(F.broadcast(total))  # one-row total
    return out.select(
        "payment_method_id", "method_name", "is_digital", "payment_count",
        (F.col("payment_count") / F.col("_all")).cast("double").alias("payment_share"),
        "amount", "refund_count",
        (F.col("refund_count") / F.col("payment_count")).cast("double").alias("refund_rate"))


def anomaly_rates(payments: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Daily share of flagged payments, marking days above ``threshold``."""
    daily = (payments.where(F.col("paid_at").isNotNull())
             .groupBy(F.to_date("paid_at").alias("paid_date"))
             .agg(F.count(F.lit(1)).alias("payments"),
                  F.count_if(F.col("payment_flag") != "valid").alias("flagged")))
    share = (F.col("flagged") / F.col("payments")).cast("double")
    return daily.select("paid_date", "payments", "flagged", share.alias("flagged_share"),
                        (share > F.lit(threshold)).alias("above_threshold"))


def paid_without_timestamp(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly ``paid`` but carry no payment time."""
    return (orders.where((F.col("status") == "paid") & F.col("paid_at").isNull())
            .select("order_id", "customer_id", "store_id", "status", "ordered_at", "updated_at"))


def approx_customer_reach(sales: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
                          dim_date: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact revenue and approximate distinct customers per store and month.

    HyperLogLog++ sketches merge map-side, so hot stores cost no more than
    others; ``relative_sd`` of 1 % keeps estimates well inside 5 %.
    """
    joined = (sales.select("customer_sk", "store_sk", "order_date_key", "revenue")
              .join(_calendar(dim_date, "year_month"), on="order_date_key", how="inner")
              .join(dim_store.select("store_sk", "store_id"), on="store_sk", how="inner")
              .join(dim_customer.select("customer_sk", "customer_id"), on="customer_sk", how="inner"))
    return (joined.groupBy("store_id", "year_month")
            .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                 F.approx_count_distinct("customer_id", relative_sd).cast("double")
                 .alias("approx_customers")))


def reconcile_payments(orders: DataFrame, payments: DataFrame, flagged: DataFrame,
                       currency: str = "NGN") -> DataFrame:
    """Each order's total against the money received for it.

    One row per order id found in orders, valid payments or the quarantine;
    payments without an order id share one row. The three inputs are stacked and
    aggregated once, so an id with very many payments is reduced before the
    shuffle. Only payments in the home ``currency`` enter the sums.
    """
    home = F.coalesce(F.upper(F.trim("currency")) == currency, F.lit(False))
    received = payments.select(
        "order_id",
        F.when(home & ~F.col("is_refund") & (F.col("payment_status") == "paid"), F.col("amount_paid")).alias("paid"),
        F.when(home & F.col("is_refund"), F.col("amount_paid")).alias("refunded"),
        (~home).cast("int").alias("foreign"))
    known = orders.select("order_id", F.lit(True).alias("known"), F.col("is_deleted").alias("is_cancelled"), "total_amount")
    rows = (known.unionByName(received, allowMissingColumns=True)
            .unionByName(flagged.select("order_id", F.lit(1).alias("flagged")), allowMissingColumns=True))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    balance = F.col("balance")
    return (rows.groupBy("order_id")
            .agg(F.coalesce(F.max("known"), F.lit(False)).alias("known_order"),
                 F.max("is_cancelled").alias("is_cancelled"), F.max("total_amount").alias("total_amount"),
                 total("paid").cast(SUM_MONEY).alias("paid"), total("refunded").cast(SUM_MONEY).alias("refunded"),
                 total("foreign").cast("bigint").alias("foreign_payments"),
                 total("flagged").cast("bigint").alias("flagged"))
            .withColumn("balance", (F.col("total_amount") - F.col("paid")).cast("decimal(23,2)"))
            .withColumn("outcome", F.when(balance == 0, "settled").when(balance > 0, "underpaid")
                        .when(balance < 0, "overpaid")))


def fulfilment_times(lifecycle: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Exact median hours between milestones per store and month of the order.

    Percentiles interpolate between neighbours. Hours have one decimal place, so
    Spark keeps one counter per distinct value, however many orders a store has.
    """
    month = dim_date.select(F.col("date_key").alias("order_date_key"),
                            F.date_format("calendar_date", "yyyy-MM").alias("year_month"))
    joined = (lifecycle.join(F.broadcast(month), "order_date_key")
              .join(dim_store.select("store_sk", "store_id"), "store_sk"))

    def percentile(column: str, share: float):
        return F.percentile(F.col(column).cast("double"), F.lit(share))

    return joined.groupBy("store_id", "year_month").agg(
        F.count("*").alias("orders"), F.count_if("is_cancelled").alias("cancelled"),
        F.count("delivered_at").alias("delivered"),
        percentile("hours_to_payment", 0.5).alias("median_to_payment"),
        percentile("hours_to_shipment", 0.5).alias("median_to_shipment"),
        percentile("hours_to_delivery", 0.5).alias("median_to_delivery"),
        percentile("total_hours", 0.9).alias("p90_total"))


def cohort_retention(sales: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """How many customers of each first-purchase quarter buy again in later ones.

    Sales shrink to one row per customer and quarter first; cohorts are found on
    those rows.
    """
    quarter = dim_date.select(F.col("date_key").alias("order_date_key"),
                              (F.year("calendar_date") * 4 + F.quarter("calendar_date") - 1).alias("quarter"))
    per_customer = (sales.join(F.broadcast(quarter), "order_date_key")
                    .join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
                    .groupBy("customer_id", "quarter")
                    .agg(F.count_distinct("order_id").alias("orders"), F.sum("revenue").alias("revenue")))
    first = F.min("quarter").over(Window.partitionBy("customer_id"))
    counted = (per_customer.withColumn("first", first).groupBy("first", "quarter")
               .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"),
                    F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    size = F.max(F.when(F.col("quarter") == F.col("first"), F.col("customers"))).over(Window.partitionBy("first"))

    def label(column: str):
        return F.format_string("Q%d %d", F.col(column) % 4 + 1, F.floor(F.col(column) / 4))

    return counted.withColumn("cohort_size", size).select(
        label("first").alias("cohort"), label("quarter").alias("year_quarter"),
        (F.col("quarter") - F.col("first")).alias("quarters_since"), "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue")


def store_scorecard(sales: DataFrame, payments: DataFrame, lifecycle: DataFrame, closing_stock: DataFrame,
                    dim_store: DataFrame, months: DataFrame, currency: str = "NGN") -> DataFrame:
    """Sales, orders, payments and stock of every store in every month of ``months``.

    Each fact counts by its own date. All are cut to store, month and measures,
    stacked and summed once, so a busy store is reduced before the shuffle; months
    in which nothing happened stay, with zeros.
    """
    def counted(fact: DataFrame, date_key: str, **measures) -> DataFrame:
        month = F.format_string("%04d-%02d", F.floor(F.col(date_key) / 10000), F.floor(F.col(date_key) / 100) % 100)
        return (fact.where(F.col("store_sk").isNotNull() & F.col(date_key).isNotNull())
                .select("store_sk", month.alias("year_month"), *[m.alias(n) for n, m in measures.items()]))

    home = payments.where(F.upper(F.trim("currency")) == currency)
    amount, refund, one = F.col("amount_paid"), F.col("is_refund"), F.lit(1)
    parts = [counted(sales, "order_date_key", revenue=F.col("revenue"), gross_profit=F.col("gross_profit")),
             counted(lifecycle, "order_date_key", orders_placed=one),
             counted(lifecycle, "delivered_date_key", orders_delivered=one),
             counted(home, "payment_date_key", collected=F.when(~refund, amount), refunded=F.when(refund, amount)),
             closing_stock]
    types = {"revenue": SUM_MONEY, "gross_profit": "decimal(28,2)", "orders_placed": "bigint", "orders_delivered": "bigint",
             "collected": SUM_MONEY, "refunded": SUM_MONEY, "closing_stock": "bigint"}
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    sums = stacked.groupBy("store_sk", "year_month").agg(*[F.sum(m).alias(m) for m in types])
    every = dim_store.select("store_sk", "store_id").crossJoin(F.broadcast(months.select("year_month")))  # calendar months
    return every.join(sums, ["store_sk", "year_month"], "left").select(
        "store_id", "year_month", *[F.coalesce(F.col(m), F.lit(0)).cast(t).alias(m) for m, t in types.items()])


def vip_candidates(sales: DataFrame, dim_customer: DataFrame, as_of: dt.date = dt.date(2025, 12, 26),
                   days: int = 365) -> DataFrame:
    """Retail customers with recent sales, and the share of VIP customers who spent less.

    Sales of all versions of a customer count; segment and deletion are those of the
    current one. VIP customers are counted per distinct revenue and added up in
    revenue order over ranges, so no task sees all customers.
    """
    def key(day: dt.date) -> int:
        return day.year * 10000 + day.month * 100 + day.day

    spent = (sales.where(F.col("order_date_key").between(key(as_of - dt.timedelta(days=days - 1)), key(as_of)))
             .select("customer_sk", "order_id", "revenue")
             .join(dim_customer.select("customer_sk", "customer_id"), "customer_sk")
             .groupBy("customer_id").agg(F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders")))
    people = (dim_customer.where(F.col("valid_to").isNull() & ~F.col("is_deleted") & F.col("segment").isin("retail", "vip"))
              .select("customer_id", (F.col("segment") == "vip").alias("vip")).join(spent, "customer_id", "left")
              .where(F.col("vip") | F.col("orders").isNotNull())
              .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY)))
    by_revenue = people.groupBy("revenue").agg(F.count_if("vip").alias("vips"))
    below = running_totals(by_revenue, [F.col("revenue")], {"up_to": F.col("vips")}).select(
        "revenue", (F.col("up_to") - F.col("vips")).alias("below"))
    total = by_revenue.agg(F.sum("vips").alias("all_vips"))
    return (people.where(~F.col("vip")).join(below, "revenue").crossJoin(F.broadcast(total))  # one-row total
            .select("customer_id", "revenue", "orders",
                    F.when(F.col("all_vips") > 0, F.col("below") / F.col("all_vips")).cast("double").alias("vip_share")))
