"""Removal of long passages that occur more than once in a corpus.

Content-defined anchors (the smallest hash in each window) cut the text that may
repeat into phrases, at the same places in every copy. Phrases with equal hashes
are repeats as a whole. Where a phrase matches only in part, and in one copy of
each repeated phrase, every window of the required length is looked up on its
own, so the result equals that of comparing all windows of all documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import Words, range_hashes, slices


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest phrase hash in each window, and all hashes so chosen, once per place.

    Equal windows have equal anchors, wherever they stand.
    """
    gram = (window + 1) // 2
    at = np.arange(len(words) - gram + 1)
    hashes = range_hashes(words, at, at + gram)
    width = window - gram + 1
    lowest = sliding(np.minimum, hashes, width)
    edge = np.zeros(width - 1, np.uint64)
    chosen = hashes == sliding(np.maximum, np.concatenate([edge, lowest, edge]), width)
    return lowest, hashes[chosen]


def _per_text(docs: DataFrame, schema: str, work: Callable, *columns: str) -> DataFrame:
    """Apply ``work(row values, word hashes)`` to each text; it gives columns of equal length."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64() if c.endswith("long") else pa.bool_() for c in schema.split(", ")]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                given = zip(*(part.column(c) for c in columns))
                out = [work(row, words.hashes[a:b]) for row, a, b in zip(given, words.first[:-1], words.first[1:])]
                out = [o for o in out if o is not None]
                yield pa.record_batch([pa.array(np.concatenate(c) if out else [], t)
                                       for c, t in zip(zip(*out) if out else [[]] * len(types), types)], names)

    return docs.select("text", *columns).mapInArrow(rows, schema)


def _numbers(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False)


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Per document (doc_id, text) with repeated windows: where they start, as lists.

    Returns doc_id, starts and counts: ``counts[i]`` windows from word
    ``starts[i]`` on occur elsewhere too.
    """

    def anchor_rows(row, words):
        if len(words) < window:
            return None
        found, times = np.unique(anchors(words, window)[1], return_counts=True)
        return np.full(len(found), row[0].as_py()), found.view(np.int64), times > 1

    def phrase_rows(row, words):
        if len(words) < window:
            return None
        lowest = anchors(words, window)[0]
        shared = np.isin(lowest, _numbers(row[1]).view(np.uint64))
        new = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        ends = np.append(new[1:], len(lowest))
        new, ends = new[shared[new]], ends[shared[new]]
        phrases = range_hashes(words, new, ends + window - 1).view(np.int64)
        return np.full(len(new), row[0].as_py()), phrases, new, ends - new

    def window_rows(row, words):
        starts, counts, matched = (_numbers(v) for v in row[1:])
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        hashes = range_hashes(words, at, at + window).view(np.int64)
        return np.full(len(at), row[0].as_py()), hashes, at, np.repeat(matched, counts)

    found = _per_text(texts, "doc_id long, anchor long, again boolean", anchor_rows, "doc_id")
    places = Window.partitionBy("anchor")
    shared = (found.withColumn("n", F.count("*").over(places)).where("n > 1 or again")
              .groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    phrases = _per_text(texts.join(shared, "doc_id"), "doc_id long, phrase long, start long, count long",
                        phrase_rows, "doc_id", "anchors")
    same = Window.partitionBy("phrase")
    phrases = (phrases.withColumn("matched", F.count("*").over(same) > 1)
               .withColumn("reference", F.min(F.struct("doc_id", "start")).over(same) == F.struct("doc_id", "start")))
    factors = phrases.where("matched").select("doc_id", "start", "count")

    # Phrases without a match, and the reference copy of each other phrase, window by window.
    checked = (phrases.where("reference").groupBy("doc_id")
               .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"),
                    F.collect_list("matched").alias("known")))
    windows = _per_text(texts.join(checked, "doc_id"), "doc_id long, window long, start long, known boolean",
                        window_rows, "doc_id", "starts", "counts", "known")
    partial = (windows.withColumn("n", F.count("*").over(Window.partitionBy("window")))
               .where("n > 1 and not known").select("doc_id", "start", F.lit(1).cast("long").alias("count")))
    return factors.unionByName(partial).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that also start elsewhere.

    Elsewhere includes the same document; windows are judged on the input, so
    all copies of a passage go. Returns doc_id, n_words, n_removed, kept_text
    (the remaining words joined by one space; the text unchanged, null
    included, when nothing is removed) and kept_sha256 of the joined words.
    Texts shorter than a window stay whole. doc_id identifies a row.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text").repartition("doc_id")  # one shuffle, read by each step
    spans = repeated_spans(texts, window)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                out = []
                for doc_id, text, starts, counts in zip(*(part.column(c) for c in ("doc_id", "text", "starts", "counts"))):
                    text = text.as_py()
                    words = (text or "").encode().split()
                    kept = words
                    if starts.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        np.add.at(change, _numbers(starts), 1)
                        np.add.at(change, _numbers(starts) + _numbers(counts) + window - 1, -1)
                        kept = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    joined = b" ".join(kept)
                    out.append((doc_id.as_py(), len(words), len(words) - len(kept),
                                text if len(kept) == len(words) else joined.decode(),
                                hashlib.sha256(joined).hexdigest()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*out) if out else [[]] * 5, [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])],
                    ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "starts", "counts").mapInArrow(
        rows, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 or more repeated words."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("kept_text")
