"""Removal of lines that an earlier document already holds.

Only hashes of lines are shuffled. They are range-partitioned and sorted by
document and position, so the first occurrence of each line streams by before
its repeats. What comes back is a small bitmap for each document that loses
lines; texts meet only their own bitmap. Everything is built-in column functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = 64  # lines in one word of a bitmap


def line_key(line: Column) -> Column:
    """A line without white space around it and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(" \t\n\x0b\f\r")), string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(docs: DataFrame, shortest: int) -> DataFrame:
    """doc_id, row (a hash of the text), position and 128-bit hash of each line long enough.

    Among 10**12 different lines some would share a 64-bit hash.
    """
    lines = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("row"), F.posexplode(F.split("text", "\n")).alias("position", "line"))
    keyed = lines.withColumn("key", line_key(F.col("line"))).where(F.length("key") >= shortest)
    return keyed.select("doc_id", "row", "position", F.xxhash64("key").alias("high"),
                        F.xxhash64(F.lit(WORD), "key").alias("low"))


def _seen_before(group: list[str]) -> Column:
    """Whether a smaller doc_id comes first in the sorted rows of ``group``."""
    earlier = Window.partitionBy(*group).orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    return F.first("doc_id").over(earlier) < F.col("doc_id")


def keep_bitmaps(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) stay, for each document that loses any.

    A line of at least ``shortest`` code points stays only in the smallest
    doc_id that holds it, there as often as it occurs. Returns doc_id, row (the
    xxhash64 of the text) and keep: pairs of a word number and 64 bits, set for
    lines that stay. Words whose lines all stay are left out.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A very common line is first settled within shares of the documents. One
    # document of each share stays open; settled repeats scatter by their own
    # hash in the next step, so no task gathers all rows of one line.
    shares = line_hashes(docs, shortest).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(tasks)))
    settled = (shares.repartitionByRange("high", "share")
               .withColumn("again", _seen_before(["high", "low", "share"]))
               .withColumn("high", F.when(F.col("again"), F.xxhash64("doc_id", "position")).otherwise(F.col("high"))))
    repeats = (settled.repartitionByRange("high")
               .withColumn("later", _seen_before(["high", "low", "again"])).where("again or later"))
    words = (repeats.groupBy("doc_id", "row", F.floor(F.col("position") / WORD).cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(F.expr(f"shiftleft(1L, position % {WORD})"))).alias("bits")))
    return words.groupBy("doc_id", "row").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The array ``lines`` without those whose bit in ``keep`` is not set."""
    bits = F.sequence(F.lit(0), F.lit(WORD - 1))
    dropped = F.flatten(F.transform(keep, lambda w: F.transform(
        F.filter(bits, lambda bit: F.getbit(w["bits"], bit) == 0), lambda bit: w["word"] * WORD + bit)))
    # The bounds are zipped: an array named inside the function would be built again for each of its elements.
    bounds = F.arrays_zip(F.concat(F.array(F.lit(-1)), dropped).alias("last"), F.concat(dropped, F.array(F.size(lines))).alias("next"))
    return F.flatten(F.transform(bounds, lambda b: F.slice(lines, b["last"] + 2, b["next"] - b["last"] - 1)))


def drop_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """doc_id, n_lines, n_dropped and kept_text for every row of ``docs`` (doc_id, text).

    See :func:`keep_bitmaps` for which lines stay; they are joined by line
    feeds. A null or empty text is one empty line. Rows that share a doc_id
    count as one document. A row without doc_id keeps its lines and takes
    none from others.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bitmaps = keep_bitmaps(docs, shortest).hint("shuffle_hash")  # far smaller than the texts, which need no sort then
    marked = (rows.withColumn("row", F.xxhash64("text")).join(bitmaps, ["doc_id", "row"], "left")
              .withColumn("lines", F.split("text", "\n")))
    left = marked.withColumn("kept", F.when(F.col("keep").isNotNull(), kept_lines(F.col("lines"), F.col("keep"))))
    return left.select("doc_id", F.size("lines").cast("long").alias("n_lines"),
                       F.when(F.col("kept").isNull(), 0).otherwise(F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                       F.coalesce(F.array_join("kept", "\n"), "text").alias("kept_text"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document, and the hash of what is left."""
    found = drop_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
