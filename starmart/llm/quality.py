"""Quality rules for documents: surface counts and a likelihood ratio.

The ratio compares two multinomials over hashed token n-grams, one fitted on
trusted documents and one on the whole corpus. Text that reads unlike the
trusted documents scores low. Everything is built-in column functions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
TOKEN = r"\w+|[^\w\s]+"  # letters and digits, or a run of other signs
REPEAT = 5  # words in a window that counts as repeated
BUCKETS = 1 << 13


def words_of(text: Column) -> Column:
    """The words of a non-null text as an array."""
    inner = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE))


def neighbours(hashes: str, size: int) -> Column:
    """A hash of each ``size`` consecutive elements of an array of hashes."""
    count = F.greatest(F.size(hashes) - size + 1, F.lit(0))
    return F.transform(F.arrays_zip(*[F.slice(hashes, i + 1, count).alias(f"h{i}") for i in range(size)]),
                       lambda window: F.xxhash64(window))


def with_surface_counts(docs: DataFrame) -> DataFrame:
    """doc_id, text and the counts that the base rules read (all long, 0 for a null text).

    n_words; word_chars, their code points; n_symbols, characters of
    ``#*$%&|<>``; n_dup_lines, lines with a word that equal an earlier line;
    n_repeat_words, words inside windows of five words found twice or more.
    """
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
             .select("*", words_of(F.col("_text")).alias("_words"), lines.alias("_lines")))
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = hashed.select("*", neighbours("_hashes", REPEAT).alias("_windows"))
    # Only texts with a repeated window sort theirs, with places, to find which.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = windows.select("*", F.when(repeats, placed).alias("_sorted"))

    def same(i: Column, j: Column) -> Column:
        return F.get("_sorted", i)["h"] == F.get("_sorted", j)["h"]

    found = F.filter("_sorted", lambda x, i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)))
    starts = ordered.select("*", F.sort_array(F.transform(found, lambda x: x["i"])).alias("_starts"))
    covered = F.aggregate(F.transform("_starts", lambda x, i: F.least(F.get("_starts", i + 1) - x, F.lit(REPEAT))),
                          F.lit(0), lambda total, n: total + n)
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
    }
    return starts.select("doc_id", F.col("_text").alias("text"), *[c.cast("long").alias(n) for n, c in counts.items()])


def with_grams(texts: DataFrame) -> DataFrame:
    """``texts`` with the hashes of each token and each pair of neighbouring tokens as _grams."""
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    hashed = texts.withColumn("_tokens", F.transform(tokens, lambda t: F.xxhash64(t)))
    return hashed.withColumn("_grams", F.concat("_tokens", neighbours("_tokens", 2))).drop("_tokens")


def _bucket(gram: Column) -> Column:
    return F.pmod(gram, F.lit(BUCKETS)).cast("int")


def log_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int = 20_000) -> list[float]:
    """Per bucket, the log of its share in trusted documents over that in all ``docs``.

    ``trusted`` holds doc_ids, of which the ``most_trusted`` with the smallest
    hashes are used. The corpus counts cover every document. Each trusted count
    is smoothed with the corpus share, so a rare bucket stays near 0.
    """
    chosen = (trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
              .withColumn("_good", F.lit(1)))
    counts = (with_grams(docs.where("text is not null").select("doc_id", "text")
                         .join(F.broadcast(chosen), "doc_id", "left").select("_good", "text"))
              # the outer form: for the plain one Spark adds a filter that builds the arrays again
              .select("_good", F.explode_outer("_grams").alias("gram")).where("gram is not null")
              .groupBy(_bucket(F.col("gram")).alias("bucket"))
              .agg(F.count("*").alias("raw"), F.count("_good").alias("good")).collect())
    raw, good = sum(r.raw for r in counts), sum(r.good for r in counts)
    out = [0.0] * BUCKETS
    if good:
        for r in counts:
            prior = r.raw / raw
            out[r.bucket] = math.log((r.good + BUCKETS * prior) / (good + BUCKETS) / prior)
    return out


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = -0.25) -> DataFrame:
    """Surface counts, base_failed, score and kept for every row of ``docs`` (doc_id, text).

    ``score`` is the mean log ratio of a document's n-grams, so length does not
    matter; ``kept`` needs a score of at least ``threshold`` and passed base
    rules (ten words or more, at most 20 % of them in repeated windows).
    Without trusted documents every score is 0. Null texts have no words.
    """
    ratios = F.from_json(F.lit(json.dumps(log_ratios(docs, trusted))), "array<double>")
    total = F.aggregate("_grams", F.lit(0.0), lambda a, gram: a + F.get(ratios, _bucket(gram)))
    scored = (with_grams(with_surface_counts(docs))
              .withColumn("score", total / F.greatest(F.size("_grams"), F.lit(1))))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "score"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass, with those labelled as good as the trusted ones."""
    trusted = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1")
    return judge(spark.read.parquet(f"{root}/documents.parquet"), trusted)
