"""Global ranks and running totals without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task. The
helpers here keep the work distributed: rows are range-partitioned on the
sort order, each partition computes its own running totals, and a table with
one row per partition (so its size is bounded by the partition count, not by
the data) supplies the offsets that turn local totals into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import new_run_dir


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, Column],
                   row_number: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums (and optionally a 1-based row number).

    ``order`` must be a total order (add a tie-breaker) for the result to be
    deterministic. ``sums`` maps output names to the columns to accumulate.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    measures = dict(sums)
    if row_number:
        measures[row_number] = F.lit(1).cast("bigint")
    staged = df.select("*", *[c.alias(f"_m_{k}") for k, c in measures.items()])
    # Range bounds come from a sample, so two evaluations can cut the rows
    # differently. The tagged rows are written once for both uses below.
    path = new_run_dir(spark, "ranking")
    staged.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.select("*", *[F.sum(f"_m_{k}").over(local).alias(f"_l_{k}")
                                      for k in measures])
    per_part = ranged.groupBy("_part").agg(*[F.sum(f"_m_{k}").alias(f"_t_{k}") for k in measures])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", *[
        F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in measures])
    out = with_local.join(F.broadcast(offsets), on="_part", how="left")
    result = out.select(*df.columns, *[
        (F.col(f"_l_{k}") + F.col(f"_o_{k}")).alias(k) for k in measures])
    if row_number:
        result = result.withColumn(row_number, F.col(row_number).cast("int"))
    return result


def with_previous(df: DataFrame, column: str, order: Column, out: str) -> DataFrame:
    """Add the value that ``column`` has in the row before, in ``order`` over all rows.

    Each range of rows looks back within itself; its first row takes the last
    value of the range before, from a table with one row for each range.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "previous")
    # Written once, as two evaluations can cut the ranges differently.
    (df.withColumn("_order", order).repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "_order")
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    last = F.max_by(F.struct(F.col(column).alias("value")), F.struct(F.col("_order").isNotNull(), "_order"))
    handed = (ranged.groupBy("_part").agg(last.alias("_last"))
              .select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_handed")))
    within = Window.partitionBy("_part").orderBy("_order")
    first = F.row_number().over(within) == 1
    looked = ranged.withColumns({"_first": first, "_before": F.lag(column).over(within)}).join(F.broadcast(handed), "_part")
    return looked.select(*df.columns, F.when(F.col("_first"), F.col("_handed.value")).otherwise(F.col("_before")).alias(out))


def competition_rank(df: DataFrame, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """``1 + number of rows with a strictly greater value``; NULLs rank last.

    Ranks are computed on the histogram of distinct values (one row per
    value), then joined back, so ties cost nothing extra.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col(value).desc_nulls_last()]
    cum = running_totals(hist, order, {"_cum": F.col("_n")}, partitions=partitions)
    ranks = cum.select(F.col(value).alias("_rank_value"),
                       (F.col("_cum") - F.col("_n") + 1).cast("int").alias(out))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]), "left")
    return joined.drop("_rank_value")
