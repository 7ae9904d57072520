"""Accuracy on documents kept out of training, and texts without any language."""

import random

from pyspark.sql import functions as F

from starmart.llm.language import add_language, fit, identify_languages


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = identify_languages(spark, sf001).where("held_out and lang_pred <> 'und'").join(labels, "doc_id")
    right, total = found.where("lang is not null").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right / total > 0.95


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 $ 3", "x"), (4, "words here", "x")],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in add_language(docs, fit(docs)).collect()}
    assert found == {1: ("und", True), 2: ("und", True), 3: ("und", True), 4: ("x", True)}
    assert add_language(docs.limit(0), fit(docs.limit(0))).collect() == []


def test_very_long_texts_keep_their_language(spark):
    # Made-up languages: words over mostly different letters, with enough n-grams to fill every bucket.
    pick = random.Random(5)

    def prose(letters, words):
        return " ".join("".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(words))

    kinds = {"x": "abcdefghijklmnopqr", "y": "ijklmnopqrstuvwxyz"}
    known = spark.createDataFrame([(i, prose(kinds[k], 200), k) for i, k in enumerate("xy" * 30)],
                                  "doc_id long, text string, lang string")
    long = spark.createDataFrame([(k, prose(kinds[k], 400_000)) for k in kinds], "lang string, text string")
    found = {r.lang: (r.lang_pred, r.score) for r in add_language(long, fit(known)).drop("text").collect()}
    assert {k: v[0] for k, v in found.items()} == {"x": "x", "y": "y"}
    assert min(v[1] for v in found.values()) > 0.6
