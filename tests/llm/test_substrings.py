"""Removed passages against a lookup of every window of every document."""

import hashlib
import random
from collections import Counter

import pytest

from starmart.llm.substrings import remove_repeats


def every_window(texts: dict[int, str | None], size: int) -> dict[int, tuple[int, int, str]]:
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    times = Counter(tuple(w[i:i + size]) for w in words.values() for i in range(len(w) - size + 1))
    out = {}
    for doc, w in words.items():
        gone = {j for i in range(len(w) - size + 1) if times[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("size", [5, 35])
def test_same_as_every_window(spark, size):
    """Made-up texts that share passages of about the window's length, plus odd rows."""
    pick = random.Random(size)
    passages = [[f"p{pick.randrange(40)}" for _ in range(pick.randrange(size - 2, 3 * size))] for _ in range(12)]
    texts = {0: None, 1: "", 2: " \n ", 3: "a " * (4 * size), 4: "a b c " * size, 5: "word", 6: "a " * size}
    for i in range(7, 90):
        words = []
        for _ in range(pick.randrange(1, 6)):
            words += [f"u{pick.randrange(10**6)}" for _ in range(pick.randrange(0, size))]
            passage = pick.choice(passages)
            start = pick.randrange(0, 4)
            words += passage[start:len(passage) - pick.randrange(0, 4)]
        texts[i] = "\n".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    found = remove_repeats(docs, size).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == every_window(texts, size)
    assert len(found) == len(texts)
    assert all(r.kept_text == texts[r.doc_id] for r in found if r.n_removed == 0)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
