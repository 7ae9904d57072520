"""Unigram splits against a plain search, and texts that decode to themselves."""

import os

import pytest

from starmart.llm.unigram import BYTE_PENALTY, best_splits, decode, encode, load_vocabulary

TEXTS = [None, "", " ", "a", "  two  spaces ", "Hello world", "line\nbreak\tand\r\n", "über 世界 \U0001F600 \U00013000",
         "x" * 3000, "the " * 500, "\0", "Ünïcödé" * 40]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_splits_have_the_highest_score(vocabulary):
    single = set(vocabulary.byte_ids.tolist())
    ids = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in single}
    worst = vocabulary.scores.min() - BYTE_PENALTY
    words = ["▁the", "▁unbelievable", "▁▁▁", "", "é\U00013000x", "antidisestablishmentarianism", "▁Übergrößenträger"]
    for word, split in zip(words, best_splits(words, vocabulary)):
        data = word.encode()
        best = [0.0]
        for end in range(1, len(data) + 1):
            best.append(max(best[start] + (vocabulary.scores[ids[data[start:end]]] if data[start:end] in ids else worst)
                            for start in range(end) if data[start:end] in ids or end - start == 1))
        assert b"".join(vocabulary.pieces[i] for i in split) == data
        assert sum(worst if i in single else vocabulary.scores[i] for i in split) == pytest.approx(best[-1])


def test_round_trip(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = encode(docs, vocabulary)
    assert encoded.columns == ["doc_id", "ids"]
    assert {r.doc_id: r.text for r in decode(encoded, vocabulary).collect()} == dict(enumerate(TEXTS))
    assert encode(docs.limit(0), vocabulary).collect() == []
