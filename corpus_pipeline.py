"""From raw documents to packed training sequences, in stages.

Each stage takes the rows its predecessor kept. Its output is written before
the next one starts, so a lost executor never costs more than one stage. All
stages but the last return the columns of ``documents``. Rows are told apart by
their place in the table, so documents may share a doc_id or have none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.exact_copies import exact_copies
from starmart.llm.language import UNDETERMINED, add_language, fit
from starmart.llm.packing import pack
from starmart.llm.similar_sets import link_documents
from starmart.llm.storage import stored
from starmart.llm.substrings import remove_repeats


def keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a key for each row, and (doc_id, text) with that key as doc_id.

    A stage reads a written table, whose rows get the same keys each time.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return rows, rows.select(F.col("_row").alias("doc_id"), "text")


def one_of_each(rows: DataFrame, groups: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Of the rows in each group, the one with the smallest doc_id."""
    members = groups.select(F.col("doc_id").alias("_row"), F.col(group).alias("_group")).join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    chosen = members.groupBy("_group").agg(F.min_by("_row", order).alias("_row")).select("_row")
    return rows.join(chosen, "_row", "left_semi").select(columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without any (no letters) go."""
    found = add_language(docs, fit(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space at most, the one with the smallest doc_id stays."""
    rows, texts = keyed(docs)
    return one_of_each(rows, exact_copies(texts), "keep_id", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by 80 % equal five-word shingles, the one with the smallest doc_id stays."""
    rows, texts = keyed(docs)
    return one_of_each(rows, link_documents(texts, size=5, percent=80), "component_id", docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 35 or more words that occur elsewhere leave the texts; no document goes."""
    rows, texts = keyed(docs)
    left = remove_repeats(texts).select(F.col("doc_id").alias("_row"), F.col("kept_text").alias("text"))
    return (rows.drop("text").join(left, "_row").withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of a document with its place in sequences of 1024."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", identify_language),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
