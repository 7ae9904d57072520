"""Draws documents whose n-grams resemble a target corpus.

Importance weights compare the share of hashed word n-grams in the target with
their share in the raw corpus. Adding seeded Gumbel noise to the log weights and
taking the highest scores draws without replacement in proportion to the weights.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.checksums import joined_sums, range_sums
from starmart.llm.radix import with_rank
from starmart.llm.words import LOWER, slices, text_buffer, word_bounds

BUCKETS = 10_000
# Words are runs of digits, letters and all characters beyond ASCII.
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and pairs of neighbouring words of a column of texts, A-Z lower-cased.

    Returns the buckets, the row of each and each row's number of words.
    """
    raw, at = text_buffer(texts)
    raw = LOWER[raw]
    starts, ends = word_bounds(raw, at, APART)
    row = np.searchsorted(at, starts, "right") - 1
    sums = range_sums(raw, starts, ends)
    pairs = joined_sums(sums[:-1], sums[1:], raw, starts[1:], ends[1:])
    inside = row[1:] == row[:-1]
    buckets = np.concatenate([sums, pairs[inside]]) % BUCKETS
    return buckets, np.concatenate([row, row[1:][inside]]), np.bincount(row, minlength=len(texts))


def _map(docs: DataFrame, schema: str, work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield work(part)

    return docs.mapInArrow(rows, schema)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts (column text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(features(part.column("text"))[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(rows, "bucket long, n long").groupBy("bucket").sum("n").collect():
        out[bucket] = n
    return out


def log_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, the log ratio of its smoothed shares in target and raw corpus, in thousandths."""
    all_raw, all_target = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_target)))
                     for s, t in zip(raw.tolist(), target.tolist())])


def gumbel(doc_id: int | None, seed: int) -> int:
    """Noise of a document in thousandths; the same for the same seed and doc_id."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weigh(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score for every row of ``docs`` (doc_id, text)."""

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        buckets, row, n_words = features(part.column("text"))
        n_features = np.bincount(row, minlength=part.num_rows)
        total = np.bincount(row, gains[buckets], part.num_rows).astype(np.int64)  # exact below 2**53
        weight = total // np.maximum(n_features, 1)
        noise = np.array([gumbel(i, seed) for i in part.column("doc_id").to_pylist()], np.int64)
        return pa.record_batch([part.column("doc_id").cast(pa.int64()), *map(pa.array, (n_words, n_features, weight, weight + noise))],
                               ["doc_id", "n_words", "n_features", "weight", "score"])

    return _map(docs.select("doc_id", "text"), "doc_id long, n_words long, n_features long, weight long, score long", work)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by resemblance to ``target``.

    Returns doc_id, n_features, weight (mean log ratio of the document's
    n-grams, in thousandths), score (weight plus noise) and rank, 1 for the
    highest score, null for documents not drawn, for every row of ``docs``
    (doc_id, text). Equal scores go by doc_id; rows equal in both, and rows
    without doc_id, which come last among equals, by chance. Null texts have no
    words. An empty ``target`` favours no document over another.
    """
    scored = weigh(docs, log_gains(bucket_counts(docs), bucket_counts(target)), seed)
    keyed = scored.withColumn("_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    ranked = with_rank(keyed.withColumn("_short", (F.col("n_words") < least_words).cast("long")),
                       {"_short": False, "score": True, "_id": False})
    drawn = ranked.where("_short = 0").count() * percent // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by resemblance to the benchmark's texts."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
