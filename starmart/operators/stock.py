"""Stock control: what left the shelves against what was due, and when shelves were empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import rounded_ratio
from starmart.operators.dimensions import DEFAULT_CALENDAR, Calendar
from starmart.operators.facts import signed_quantity


def reconcile_stock(orders: DataFrame, items: DataFrame, movements: DataFrame) -> DataFrame:
    """Units each order line should have shipped against units that left stock for it.

    One row per line id found among the lines or as the reference of an outgoing
    movement; movements without a reference share one row. A line is due once its
    order has shipped and is not cancelled. Lines and movements are stacked and
    aggregated once, so a reference with very many movements is reduced before the
    shuffle.
    """
    shipped = orders.select("order_id", (~F.col("is_deleted") & F.col("shipped_at").isNotNull()).alias("_shipped"))
    lines = items.select("order_item_id", "order_id", "product_id", "quantity").join(shipped, "order_id", "left").select(
        "order_item_id", F.lit(True).alias("known"), "order_id", "product_id",
        F.when(F.col("_shipped"), F.col("quantity")).otherwise(0).cast("bigint").alias("due"))
    left_stock = (movements.where((F.col("reference_type") == "order_item") & (F.col("movement_type") == "OUT"))
                  .select(F.col("reference_id").alias("order_item_id"), F.col("quantity").cast("bigint").alias("out")))
    due, out = F.col("units_due"), F.col("units_out")
    return (lines.unionByName(left_stock, allowMissingColumns=True)
            .groupBy("order_item_id")
            .agg(F.coalesce(F.max("known"), F.lit(False)).alias("known_line"),
                 F.max("order_id").alias("order_id"), F.max("product_id").alias("product_id"),
                 F.max("due").alias("units_due"), F.coalesce(F.sum("out"), F.lit(0)).alias("units_out"))
            .withColumn("units_due", F.when(F.col("known_line"), due).otherwise(0))
            .withColumn("outcome", F.when(out == due, "matched").when(out < due, "missing").when(out > due, "excess")))


def stockouts(movements: DataFrame, as_of: dt.date, calendar: Calendar = DEFAULT_CALENDAR, days: int = 30) -> DataFrame:
    """Every unbroken run of days on which a product was out of stock in a store.

    Stock is that of the daily snapshot, counted after the pair's first day with a
    net inflow and up to ``as_of``. ``lost_units`` is what the outflow of the
    ``days`` days before the run would have been over its length, less what still
    went out.

    Stock only changes on days with movements, so the work is done on those: each
    opens a stretch that lasts until the next one, and neighbouring empty stretches
    join into a run. The daily grid is never built, and a pair has at most one row
    per day.
    """
    day, pair = F.to_date("moved_at"), ["product_id", "store_id"]
    last = min(as_of, calendar.end)
    daily = (movements.where(day <= F.lit(last))
             .groupBy(*pair, day.alias("day"))
             .agg(F.coalesce(F.sum(signed_quantity()), F.lit(0)).alias("net"),
                  F.coalesce(F.sum(F.when(F.col("movement_type") == "OUT", F.col("quantity").cast("bigint"))), F.lit(0)).alias("out"))
             .withColumns({"net": F.when(F.col("day") >= F.lit(calendar.start), F.col("net")).otherwise(0),
                           "n": F.unix_date("day")}))
    whole = Window.partitionBy(*pair)
    ordered = whole.orderBy("n")
    first_in = F.min(F.when(F.col("net") > 0, F.col("n"))).over(whole)
    stretches = (daily.withColumns({
        "first_in": first_in,
        "stock": F.sum("net").over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
        "to": F.coalesce(F.lead("n").over(ordered) - 1, F.unix_date(F.lit(last))),
        "before": F.coalesce(F.sum("out").over(ordered.rangeBetween(-days, -1)), F.lit(0)),
        "before_next": F.sum("out").over(ordered.rangeBetween(1 - days, 0))})
        # The day of the first inflow itself does not count: its stretch starts a day later.
        .withColumn("late", F.col("n") == F.col("first_in"))
        .withColumn("from", F.col("n") + F.col("late").cast("int"))
        .where((F.col("n") >= F.col("first_in")) & (F.col("from") <= F.col("to")) & (F.col("stock") <= 0)))
    opens = F.coalesce(F.lag("to").over(ordered) + 1 != F.col("from"), F.lit(True)).cast("int")
    runs = (stretches.withColumn("opens", opens)
            .withColumn("run", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*pair, "run")
            .agg(F.min("from").alias("from"), F.max("to").alias("to"),
                 F.sum(F.when(F.col("late"), 0).otherwise(F.col("out"))).alias("units_out"),
                 F.min_by(F.when(F.col("late"), F.col("before_next")).otherwise(F.col("before")), "from")
                 .alias("units_out_before"))
            .withColumn("days", F.col("to") - F.col("from") + 1))

    def exact(column):
        return column.cast("decimal(20,0)")

    lost = exact(F.col("units_out_before") * F.col("days") - F.col("units_out") * days)
    return runs.select(
        *pair, F.date_from_unix_date("from").alias("first_day"), F.date_from_unix_date("to").alias("last_day"), "days",
        (F.col("to") == F.unix_date(F.lit(as_of))).alias("ongoing"), "units_out", "units_out_before",
        F.greatest(rounded_ratio(lost, exact(F.lit(days)), 2, "decimal(22,2)"), F.lit(0).cast("decimal(22,2)")).alias("lost_units"))


def monthly_closing_stock(movements: DataFrame, dim_store: DataFrame, months: DataFrame,
                          calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Units in stock per store on the last day of each month of ``months``.

    A store's stock is the sum over its products, each the running net of its
    movements since the calendar starts; so it is the running net of the store
    itself, and takes one row per store and month.
    """
    day = F.to_date("moved_at")
    net = (movements.where(day.between(F.lit(calendar.start), F.lit(calendar.end)))
           .groupBy("store_id", F.date_format(day, "yyyy-MM").alias("year_month"))
           .agg(F.sum(signed_quantity()).alias("net")))
    every = dim_store.select("store_id", "store_sk").crossJoin(F.broadcast(months.select("year_month")))  # calendar months
    running = Window.partitionBy("store_sk").orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(net, ["store_id", "year_month"], "left").select(
        "store_sk", "year_month", F.coalesce(F.sum("net").over(running), F.lit(0)).alias("closing_stock"))
