"""Language identification with string kernels.

Two texts are compared by the character n-grams that occur in both, whatever
their counts (a blended-spectrum presence kernel, cosine-normalised). One
ridge regression per language is fitted in the space that a set of landmark
texts spans (Nystroem approximation). The kernel is an inner product of
presence vectors, so landmarks and regression weights fold into one matrix,
and scoring a batch of whole texts is one matrix product. Long texts are
scored piece by piece, as presence alone says little about them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import LOWER, mix, slices, text_buffer

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)  # n-gram lengths, in bytes of the lower-cased text
BUCKETS = 1 << 13
PIECE = 1 << 14  # bytes; the n-grams of much longer texts would fill all buckets


@dataclass(frozen=True)
class LanguageModel:
    """Scores are ``presence @ weights``, one column per language."""

    languages: list[str]
    weights: np.ndarray


def presence(texts: pa.Array) -> np.ndarray:
    """One row per text: which hashed n-grams occur in it, scaled to length 1.

    A text of more than ``PIECE`` bytes has the mean of the rows of its equal
    pieces, so its score is the mean of their scores.
    """
    raw, at = text_buffer(texts)
    size = np.diff(at)
    pieces = np.maximum(-(-size // PIECE), 1)
    text = np.repeat(np.arange(len(texts)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    bounds = np.append(at[text] + nth * size[text] // pieces[text], len(raw))
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for first in range(0, len(text), 256):  # work arrays stay small however long a text is
        own = text[first:first + 256]
        cuts = bounds[first:first + len(own) + 1]
        seen = _seen(raw, cuts, at[own + 1])
        seen /= np.sqrt(np.maximum(seen.sum(1, keepdims=True), 1))
        new = np.flatnonzero(np.diff(own, prepend=-1))
        rows[own[new]] += np.add.reduceat(seen, new) if len(new) < len(own) else seen
    return rows / pieces[:, None].astype(np.float32)


def _seen(raw: np.ndarray, cuts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """1 for each n-gram that starts between two ``cuts`` and lies before the end of its text."""
    seen = np.zeros((len(ends), BUCKETS), np.float32)
    data = LOWER[raw[cuts[0]:cuts[-1] + max(ORDERS) - 1]].astype(np.uint64)
    row = np.repeat(np.arange(len(ends)), np.diff(cuts))
    room = np.repeat(ends, np.diff(cuts)) - cuts[0] - np.arange(len(row))
    grams = np.zeros(len(data), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        grams = grams[:max(len(data) - n + 1, 0)] * np.uint64(257) + data[n - 1:] + np.uint64(1)
        if n in ORDERS and len(grams):
            inside = np.flatnonzero(room[:len(grams)] >= n)
            bucket = (mix(grams[inside]) >> np.uint64(40)).astype(np.int64) % BUCKETS
            seen[row[inside], bucket] = 1
    return seen


def has_letter(texts: pa.Array) -> np.ndarray:
    return np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)


def fit(docs: DataFrame, per_language: int = 500, landmarks: int = 60,
        ridge: float = 1e-2) -> LanguageModel:
    """Fit on a bounded sample of the rows of ``docs`` (doc_id, text, lang).

    At most ``per_language`` rows of each language are used, those whose
    doc_id has the smallest hash; ``landmarks`` of them per language span the
    kernel space. Rows without a text or language teach nothing; without any
    usable row the model knows no language.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= per_language).select("doc_id", "_rank"))
    rows = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", rows=256):
                if part.num_rows:
                    found = presence(part.column("text"))
                    whole = np.diff(text_buffer(part.column("text"))[1]) <= PIECE
                    packed = [(np.packbits(x > 0) if one else x).tobytes() for x, one in zip(found, whole)]
                    yield pa.record_batch([part.column("lang"), part.column("_rank"), pa.array(packed, pa.binary())],
                                          ["lang", "rank", "packed"])

    sample = sorted(rows.mapInArrow(vectors, "lang string, rank int, packed binary").collect())
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    x = np.empty((len(sample), BUCKETS))
    for row, r in zip(x, sample):
        if len(r.packed) == BUCKETS // 8:  # a text of one piece
            row[:] = np.unpackbits(np.frombuffer(r.packed, np.uint8))
            row /= np.sqrt(max(row.sum(), 1))
        else:
            row[:] = np.frombuffer(r.packed, np.float32)
    y = np.array([[r.lang == language for language in languages] for r in sample], float)
    marks = x[[r.rank <= landmarks for r in sample]]
    values, basis = np.linalg.eigh(marks @ marks.T)
    keep = values > 1e-8 * values.max()
    project = marks.T @ (basis[:, keep] / np.sqrt(values[keep]))
    z = x @ project
    # languages weigh the same, however many rows each has
    weight = (1 / y.sum(0))[y.argmax(1)][:, None] * len(sample) / len(languages)
    solved = np.linalg.solve(z.T @ (weight * z) + ridge * len(sample) * np.eye(z.shape[1]) / z.shape[1],
                             z.T @ (weight * y))
    return LanguageModel(languages, (project @ solved).astype(np.float32))


def add_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), replacing columns of these names.

    A text that is null, empty or without any letter is ``und`` with score 0;
    ties go to the language that sorts first. Every row gives one row.
    """
    names = np.array([*model.languages, UNDETERMINED])
    docs = docs.drop("lang_pred", "score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", rows=256):
                texts = part.column("text")
                best = np.full(len(texts), len(names) - 1)
                score = np.zeros(len(texts))
                known = has_letter(texts) & (len(names) > 1)
                if known.any():
                    values = presence(texts) @ model.weights
                    best[known] = values.argmax(1)[known]
                    score[known] = values.max(1).clip(0, 1)[known]
                yield pa.record_batch([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                      [*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(scored, schema)


def held_out() -> Column:
    """Whether a document belongs to the quarter of ids kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labelled ones not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit(docs.where(~held_out()))
    return add_language(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
