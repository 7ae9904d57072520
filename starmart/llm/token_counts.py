"""Document lengths in flat token files that have no index.

Files hold unsigned ids only, each document ended by one separator id. Blocks
of a file are searched for separators independently. A prefix scan over the
blocks then tells each one how many documents came before it and where the
last of them ended, which settles documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import is_local, local_path


def _read_blocks(blocks: DataFrame, size: int) -> DataFrame:
    """file, block and ids (the block's bytes) for rows of file, length and block."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, length, block in zip(*(batch.column(c).to_pylist() for c in ("file", "length", "block"))):
                with open(local_path(file), "rb") as ids:
                    ids.seek(block * size)
                    data = ids.read(min(size, length - block * size))
                yield pa.record_batch([pa.array([file]), pa.array([block]), pa.array([data], pa.binary())],
                                      ["file", "block", "ids"])

    tasks = blocks.sparkSession.sparkContext.defaultParallelism * 4
    return blocks.repartition(tasks, "file", "block").mapInArrow(rows, "file string, block long, ids binary")


def document_lengths(spark: SparkSession, path: str, separator: int, id_type: str = "<u2",
                     block_ids: int = 1 << 20) -> DataFrame:
    """One row per document of the token files in the folder ``path``.

    Returns file, document (its number in the file from 0), start (ids before
    it), n_tokens (without the separator) and ended (false for ids after the
    last separator). Each block is read on its own, so files can have any size,
    if all machines reach ``path`` as a mounted folder. In other stores a file
    is read whole, by one task, and holds at most 2 GB. An empty file has no
    documents.
    """
    width = np.dtype(id_type).itemsize
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).where("length > 0")
    size = block_ids * width
    number = F.explode(F.expr(f"sequence(0L, (length - 1) div {size})")).alias("block")
    ids = F.expr(f"substring(content, cast(block * {size} + 1 as int), {size})")
    first = files.select("path").first()
    if first is None or is_local(first.path):
        blocks = _read_blocks(files.select(F.col("path").alias("file"), "length", number), size)
    else:
        blocks = files.select("path", "content", number).select(F.col("path").alias("file"), "block", ids.alias("ids"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, data in zip(*(batch.column(c) for c in ("file", "block", "ids"))):
                ids = np.frombuffer(data.as_buffer(), id_type)
                first = block.as_py() * block_ids
                ends = np.flatnonzero(ids == separator) + first
                yield pa.record_batch([pa.array([file.as_py()]), pa.array([block.as_py()]), pa.array([first + len(ids)]),
                                       pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "until", "ends"])

    found = blocks.mapInArrow(search, "file string, block long, until long, ends array<long>")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file", "until", "ends", F.lead("block").over(order).isNull().alias("last"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)) + 1).alias("begins"))
    # Ids after a file's last separator are a document that its end cuts off.
    open_end = F.col("last") & (F.coalesce(F.array_max("ends") + 1, F.col("begins")) < F.col("until"))
    ends = F.concat("ends", F.when(open_end, F.array("until")).otherwise(F.array().cast("array<bigint>")))
    starts = F.concat(F.array("begins"), F.transform("ends", lambda e: e + 1))
    rows = scanned.select("file", "documents", "until", starts.alias("starts"), F.posexplode(ends).alias("i", "end"))
    start = F.get("starts", F.col("i"))
    return rows.select("file", (F.col("documents") + F.col("i")).alias("document"), start.alias("start"),
                       (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("until")).alias("ended"))
