"""Distributed radix sort on composite integer keys, from the last digit to the first.

Each pass is a stable counting sort. Rows are counted by digit and block, a
prefix sum over the counts gives the first place of each digit of each block, and
a row's new place follows from its order within its block. A group of rows is
never larger than a block, however many keys are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored

DIGIT = 12  # bits


def digits_of(key: str, descending: bool = False) -> list[Column]:
    """The digits of a long column whose unsigned order is the column's order, last digit first."""
    ordered = F.col(key).bitwiseXOR(F.lit(-(1 << 63)))  # the smallest long becomes 0
    ordered = F.bitwise_not(ordered) if descending else ordered
    return [F.shiftrightunsigned(ordered, shift).bitwiseAND(F.lit((1 << DIGIT) - 1)).cast("int")
            for shift in range(0, 64, DIGIT)]


def with_rank(rows: DataFrame, order: dict[str, bool], rank: str = "rank") -> DataFrame:
    """``rows`` with their number from 1 when sorted by the keys of ``order``.

    ``order`` maps long columns without nulls to whether they descend, most
    important first. Rows with equal keys get different numbers, in any order.
    Digits that all rows share need no pass. Every pass is written out.
    """
    digits = [d for key, descending in reversed(order.items()) for d in digits_of(key, descending)]
    held = stored(rows.withColumn("_place", F.monotonically_increasing_id())
                  .withColumn("_block", F.shiftright("_place", 33)), "radix-sort")
    bounds = held.agg(F.count("*"), *[f(d) for d in digits for f in (F.min, F.max)]).first()
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = max(1, -(-bounds[0] // tasks))
    varied = [d for i, d in enumerate(digits) if bounds[1 + 2 * i] != bounds[2 + 2 * i]]
    for digit in varied or digits[:1]:
        held = stored(_counting_sort(held, digit, size), "radix-sort")
    return held.select(*rows.columns, (F.col("_place") + 1).alias(rank))


def _counting_sort(rows: DataFrame, digit: Column, size: int) -> DataFrame:
    """Places 0, 1, ... by ``digit``, equal digits in their order so far, in blocks of ``size``."""
    marked = rows.withColumn("_digit", digit)
    counts = marked.groupBy("_block", "_digit").agg(F.count("*").alias("n"))
    totals = counts.groupBy("_digit").agg(F.sum("n").alias("n"))  # a row for each digit at most
    before = Window.orderBy("_digit").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("_digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    earlier = Window.partitionBy("_digit").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("ahead", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .join(F.broadcast(firsts), "_digit").select("_block", "_digit", (F.col("first") + F.col("ahead")).alias("offset")))
    within = F.row_number().over(Window.partitionBy("_block", "_digit").orderBy("_place"))
    placed = (marked.withColumn("_within", within).join(offsets, ["_block", "_digit"])
              .withColumn("_place", F.col("offset") + F.col("_within") - 1))
    return placed.withColumn("_block", F.floor(F.col("_place") / size)).select(rows.columns)
