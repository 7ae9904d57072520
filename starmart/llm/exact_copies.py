"""Exact duplicates found by content-defined chunks.

Each text is cut where its own bytes say so, and only short identifiers of the
chunks are shuffled. Long documents are read once and never moved; copies
meet as equal lists of chunk identifiers.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import SPACES, slices

SHORTEST, USUAL, LONGEST = 1 << 10, 1 << 12, 1 << 15  # chunk sizes in bytes
_TO_SPACE = bytes.maketrans(SPACES, b" " * len(SPACES))
_RUN = re.compile(b"  +")


def normalised(text: str | None) -> bytes:
    """The UTF-8 text with each run of ASCII white space as one space (null: empty)."""
    flat = (text or "").encode().translate(_TO_SPACE)
    return _RUN.sub(b" ", flat) if b"  " in flat else flat


def chunks(data: bytes) -> list[bytes]:
    """Cut where a hash of the next eight bytes is small; chunk sizes are bounded.

    An insertion moves only the cuts near it. Empty data is one empty chunk.
    """
    if len(data) <= SHORTEST:
        return [data]
    ahead = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    cuts = np.flatnonzero(ahead * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // USUAL))
    out, start = [], 0
    while len(data) - start > SHORTEST:
        i = np.searchsorted(cuts, start + SHORTEST)
        end = min(int(cuts[i]) if i < len(cuts) else len(data), start + LONGEST)
        if end >= len(data):
            break
        out.append(data[start:end])
        start = end
    return [*out, data[start:]]


def recipes(docs: DataFrame) -> DataFrame:
    """doc_id, text_sha256 and the SHA-256 digests of the text's chunks in order."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [normalised(t) for t in part.column("text").to_pylist()]
                yield pa.record_batch([
                    part.column("doc_id"), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array([[hashlib.sha256(c).digest() for c in chunks(t)] for t in texts],
                             pa.list_(pa.binary()))], ["doc_id", "text_sha256", "digests"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, text_sha256 string, digests array<binary>")


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text) whose texts differ in white space at most.

    Returns per row doc_id, keep_id (the group's smallest doc_id), group_size,
    kept and text_sha256 (of the text with single spaces). A null text equals
    an empty one. Of rows that repeat both doc_id and text, one is kept.
    """
    parts = recipes(docs).select("doc_id", "text_sha256", F.posexplode("digests").alias("place", "digest"))
    parts = parts.withColumn("short", F.substring("digest", 1, 8))
    # A chunk is known by 8 bytes once all chunks that share them are verified
    # to have one digest; any other chunk keeps its whole digest.
    known = parts.groupBy("short").agg(F.min("digest").alias("first"))
    parts = parts.join(known, "short").select(
        "doc_id", "text_sha256", "place", F.when(F.col("digest") == F.col("first"), F.col("short"))
        .otherwise(F.col("digest")).alias("chunk"))
    texts = parts.groupBy("doc_id", "text_sha256").agg(
        F.array_sort(F.collect_set(F.struct("place", "chunk")))["chunk"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("times"))
    groups = texts.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    return (texts.join(groups, "recipe").withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
            .select("doc_id", "keep_id", "group_size",
                    ((F.col("doc_id") == F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which of each group stays."""
    return exact_copies(spark.read.parquet(f"{root}/documents.parquet"))
