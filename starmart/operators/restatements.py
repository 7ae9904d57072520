"""How reported revenue changed as late orders and corrections arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.staging import stg_order_items, stg_orders
from starmart.sources.lake import latest_per_key


def report_dates(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first day of every month from ``first`` to ``last``, and ``last`` itself."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return sorted({d for m in months if (d := dt.date(m // 12, m % 12 + 1, 1)) >= first} | {last})


def known_states(log: DataFrame, key: str, stage, last: dt.date) -> DataFrame:
    """Staged states of each record with the report dates ``[since, until)`` on which they held.

    Of the pulls between two report dates only the last one is ever seen, so the
    others go before any payload is parsed.
    """
    pulled = F.to_date("_extracted_at")
    month = F.trunc(pulled, "month")
    since = F.least(F.when(month == pulled, pulled).otherwise(F.add_months(month, 1)), F.lit(last))
    seen = latest_per_key(log.select(key, "raw_data", "_extracted_at").withColumn("since", since), [key, "since"], "_extracted_at")
    return (stage(seen.drop("since"), current=False).withColumn("since", since)
            .withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since"))))


def revenue_restatements(order_log: DataFrame, item_log: DataFrame) -> DataFrame:
    """Each sales month's orders and revenue as known on every report date.

    Nothing is computed once per report date. A line counts from the date on which
    it and its order are both known until either changes, so it adds its amount on
    one date and takes it back on another; an order counts while it has any line.
    Running totals over these few changes give every report.
    """
    pulled = F.to_date("_extracted_at")
    first, last = (order_log.select(pulled.alias("d")).unionByName(item_log.select(pulled.alias("d")))
                   .agg(F.min("d"), F.max("d")).first())
    last = last or dt.date(1970, 1, 1)  # empty logs: no line, no row
    orders = (known_states(order_log, "order_id", stg_orders, last).where(~F.col("is_deleted") & F.col("ordered_at").isNotNull())
              .select("order_id", F.date_format("ordered_at", "yyyy-MM").alias("sales_month"), "since", "until"))
    lines = (known_states(item_log, "order_item_id", stg_order_items, last)
             .select("order_id", "line_total", F.col("since").alias("_since"), F.col("until").alias("_until")))
    spans = (orders.join(lines, "order_id")
             .withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
             .where(F.col("until").isNull() | (F.col("since") < F.col("until"))))
    amount = F.coalesce("line_total", F.lit(0)).cast("decimal(12,2)")
    changes = (spans.select("order_id", "sales_month", F.inline(F.array(
        F.struct(F.col("since").alias("known_on"), F.lit(1).alias("lines"), amount.alias("amount")),
        F.struct(F.col("until").alias("known_on"), F.lit(-1).alias("lines"), (-amount).cast("decimal(12,2)").alias("amount")))))
        .where(F.col("known_on").isNotNull())
        .groupBy("order_id", "sales_month", "known_on").agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    of_order = Window.partitionBy("order_id", "sales_month").orderBy("known_on")
    counted = (F.sum("lines").over(of_order.rowsBetween(Window.unboundedPreceding, 0)) > 0).cast("int")
    per_month = (changes.withColumn("counted", counted)
                 .withColumn("orders", F.col("counted") - F.coalesce(F.lag("counted").over(of_order), F.lit(0)))
                 .groupBy("sales_month", "known_on").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount")))
    dates = F.array(*[F.lit(d) for d in report_dates(first or last, last)])
    every = per_month.groupBy("sales_month").agg(F.min("known_on").alias("_first")).select("sales_month", F.explode(dates).alias("known_on"))
    of_month = Window.partitionBy("sales_month").orderBy("known_on")
    so_far = of_month.rowsBetween(Window.unboundedPreceding, 0)
    revenue = F.col("revenue")
    return (every.join(per_month, ["sales_month", "known_on"], "left")
            .select("sales_month", "known_on", F.sum("orders").over(so_far).alias("orders"),
                    F.sum("amount").over(so_far).cast("decimal(22,2)").alias("revenue"))
            .where(F.col("orders") > 0)
            .withColumn("change", (revenue - F.lag("revenue").over(of_month)).cast("decimal(23,2)")))
