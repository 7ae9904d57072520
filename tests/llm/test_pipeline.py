"""The stages on a small table of made-up documents."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(11)
    prose = lambda n: " ".join(pick.choice(["the", "of", "and"]) + f" w{pick.randrange(10**6)}" for _ in range(n))
    base, passage = prose(150), prose(30)
    texts = [base, base.replace(" ", "  "), base + " more", prose(80), f"{prose(20)} {passage}",
             f"{passage} {prose(20)}", "12 345", None, ""]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        path = f"{tmp_path}/{number}"
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left == [[0, 1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 3, 4, 5], [0, 3, 4, 5]]
    kept = {r.doc_id: r for r in docs.collect()}
    assert kept[3].text == texts[3] and passage not in kept[4].text + kept[5].text
    assert kept[4].n_chars == len(kept[4].text) == len(texts[4]) - len(passage) - 1


def test_repeated_and_missing_ids_and_an_empty_table(spark, tmp_path):
    """Rows without doc_id, rows that share one, and repeated rows are documents of their own."""
    pick = random.Random(12)
    texts = [" ".join(f"the w{pick.randrange(10**6)} of" for _ in range(40)) for _ in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[0])]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], schema)
    for path, table, expected in (("full", docs, sorted(texts)), ("empty", docs.limit(0), [])):
        table.write.parquet(f"{tmp_path}/{path}/documents.parquet")
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            source = f"{tmp_path}/{path}/{number - 1}" if number else f"{tmp_path}/{path}/documents.parquet"
            held = spark.read.parquet(source)
            stage(spark, held, str(tmp_path)).write.parquet(f"{tmp_path}/{path}/{number}")
        assert sorted(r.text for r in held.collect()) == expected
        pieces = spark.read.parquet(f"{tmp_path}/{path}/{number}")
        assert pieces.where("start = 0").count() == len(expected)


def test_run_on_the_whole_table(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.groupBy("sequence_id").sum("length").agg({"sum(length)": "max"}).first()[0] == 1024
