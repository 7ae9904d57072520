"""Runs against a check of every period at every place, and common lengths against single words."""

import random

import numpy as np
import pytest

from starmart.llm.periodic_runs import Agreement, collapse_runs, runs_of


def every_run(w, times=4, least=6):
    found = {}
    for q in range(1, len(w) // times + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            start = i
            while i + q < len(w) and w[i] == w[i + q]:
                i += 1
            if i + q - start >= max(times * q, least):
                found.setdefault((start, i + q - start), q)
    return sorted((s, n, q) for (s, n), q in found.items())


def texts(seed, n):
    pick = random.Random(seed)
    for _ in range(n):
        words = []
        for _ in range(pick.randrange(1, 6)):
            unit = [pick.randrange(1, pick.choice([2, 3, 50])) if pick.random() < 0.9 else 9 for _ in range(pick.randrange(1, 40))]
            words += (unit * pick.randrange(1, 9))[:pick.randrange(1, 300)]
        yield words


@pytest.mark.parametrize("times", [2, 4])
def test_same_as_every_period(times):
    for words in [[], [1], [1] * 5, [1] * 6, [1, 2] * 400, *texts(times, 400)]:
        found = runs_of(np.array(words, np.uint64), times)
        assert [tuple(r) for r in found.tolist()] == every_run(words, times)


def test_common_lengths():
    for words in texts(1, 60):
        n = len(words)
        i, j = np.triu_indices(n, 1)
        if len(i):
            some = np.random.default_rng(0).integers(0, len(i), 500)
            expected = [next((k for k in range(n - b) if words[a + k] != words[b + k]), n - b) for a, b in zip(i[some], j[some])]
            assert Agreement(np.array(words, np.uint64))(i[some], j[some]).tolist() == expected


def test_collapsed_texts(spark):
    long = "a b c " * 30_000 + "end"
    rows = [(1, None, 1), (2, "", 1), (3, " \n", 1), (4, "so  so so\tso so so it goes", 1), (4, "no run", 1), (None, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = collapse_runs(docs).collect()
    assert [r.collapsed_text for r in found] == ["", "", "", "so it goes", "no run", "a b c end"]
    assert [r.strongest and tuple(r.strongest) for r in found] == [None, None, None, (0, 6, 1), None, (0, 90_000, 3)]
    assert [len(r.runs) for r in found] == [0, 0, 0, 1, 0, 1]
    assert collapse_runs(docs.limit(0)).collect() == []
