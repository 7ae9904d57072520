"""Packing of documents into training sequences along a space-filling curve.

Each document's token counts are hashed into a vector, projected to a few
dimensions and given its place on a Hilbert curve. Documents laid end to end
in that order are cut every ``length`` tokens, so a sequence holds neighbours
of similar content and no padding is needed.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored
from starmart.llm.tokens import Encoder
from starmart.llm.words import mix, slices

DIMENSIONS, BITS = 4, 15
BUCKETS = 512
_SIGNS = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (BUCKETS, DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each integer point (one row each, 0 to ``2**bits - 1``) on the Hilbert curve."""
    x = points.astype(np.int64).copy()
    dims = x.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[:, i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & low)
            x[:, 0] = np.where(high, x[:, 0] ^ low, x[:, 0]) ^ swap
            x[:, i] ^= swap
    for i in range(1, dims):
        x[:, i] ^= x[:, i - 1]
    flip = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[:, -1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip[:, None]
    key = np.zeros(len(x), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[:, i] >> level) & 1)
    return key


def curve_keys(documents: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given as arrays of token ids."""
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    bucket = (mix(np.concatenate(documents).astype(np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(row * BUCKETS + bucket, minlength=len(documents) * BUCKETS).reshape(-1, BUCKETS)
    vectors = np.sqrt(counts).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    grid = (vectors @ _SIGNS + 4) / 8 * (1 << BITS)
    return hilbert_keys(grid.clip(0, (1 << BITS) - 1))


def narrow(ids: bytes) -> bytes:
    """Ids (uint32) in two bytes each if all of them fit."""
    wide = np.frombuffer(ids, "<u4")
    return wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else ids


def widened(ids: bytes, count: int) -> bytes:
    """The ``count`` ids given to :func:`narrow`."""
    return np.frombuffer(ids, f"<u{len(ids) // count}").astype("<u4").tobytes()


def tokenised(docs: DataFrame, ranks_path: str, end_id: int) -> DataFrame:
    """doc_id, curve, doc_tokens and ids (see :func:`narrow`) with ``end_id`` after each text."""
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        for batch in batches:
            for part in slices(batch, "text", rows=1024):
                if not part.num_rows:
                    continue
                ids = [encoder.encode(t) + end for t in part.column("text").to_pylist()]
                curve = curve_keys([np.frombuffer(i, "<u4") for i in ids])
                yield pa.record_batch([part.column("doc_id"), pa.array(curve), pa.array([len(i) // 4 for i in ids]),
                                       pa.array(map(narrow, ids), pa.binary())], ["doc_id", "curve", "doc_tokens", "ids"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, curve long, doc_tokens long, ids binary")


def running_starts(sizes: DataFrame) -> DataFrame:
    """row and the tokens before it in the order of (curve, row).

    Rows are range-sorted once and written with their partition, so that the
    partitions' totals (one row each) and the rows agree on the bounds.
    """
    order = ["curve", "row"]
    ranged = stored(sizes.select(*order, "doc_tokens").repartitionByRange(*order)
                    .withColumn("part", F.spark_partition_id()), "curve-order")
    before = (ranged.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
              .select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before")))
    within = F.sum("doc_tokens").over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return (ranged.withColumn("within", within - F.col("doc_tokens")).join(F.broadcast(before), "part")
            .select("row", (F.col("before") + F.col("within")).alias("begins")))


def sequence_starts(total: int, length: int) -> np.ndarray:
    """Bounds of the sequences after the last full one: descending powers of two."""
    at = [total // length * length]
    while at[-1] < total:
        at.append(at[-1] + (1 << (total - at[-1]).bit_length() - 1))
    return np.array(at)


def pack(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, start (the document's tokens before it),
    length, ids (binary, little-endian uint32), doc_tokens, sequence_id and
    offset in the sequence. Every document ends with ``end_id``; a null text is
    that id alone. All sequences are full but for the last tokens, which fill
    sequences of descending powers of two. Rows may repeat a doc_id or have none.
    """
    tokens = stored(tokenised(docs, ranks_path, end_id).withColumn("row", F.monotonically_increasing_id()), "tokens")
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    tail = sequence_starts(total, length)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                out = []
                for doc_id, begins, size, ids in zip(*(part.column(c).to_pylist() for c in ("doc_id", "begins", "doc_tokens", "ids"))):
                    ids = widened(ids, size)
                    ends = begins + size
                    cuts = np.arange(begins // length * length, min(ends, int(tail[0])) + 1, length)
                    cuts = np.union1d(cuts, tail)
                    first = int(np.searchsorted(cuts, begins, "right")) - 1
                    number = int(begins // length if begins < tail[0]
                                 else tail[0] // length + np.searchsorted(tail, begins, "right") - 1)
                    at = begins
                    while at < ends:
                        stop = min(ends, int(cuts[first + 1])) if first + 1 < len(cuts) else ends
                        out.append((doc_id, at - begins, stop - at, ids[4 * (at - begins):4 * (stop - begins)], size,
                                    number, at - int(cuts[first])))
                        at, first, number = stop, first + 1, number + 1
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out) if out else [[]] * 7, [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    placed = (tokens.select("row", "doc_id", "doc_tokens", "ids").join(running_starts(tokens), "row")
              .select("doc_id", "begins", "doc_tokens", "ids"))
    return placed.mapInArrow(rows, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long")


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024, with a checksum of each piece."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = pack(spark.read.parquet(f"{root}/documents.parquet"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
