"""Linked groups of near-equal shingle sets against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import similar_sets
from starmart.llm.shingles import may_link, parity_sketch, same_length, shingle_sets, signatures


def invented_texts(seed: int) -> list[str | None]:
    """Made-up texts: families of near copies, exact copies and odd rows."""
    pick = random.Random(seed)
    texts: list[str | None] = [None, "", "  \n", "one", "One", "one two", "ONE  two", "a b c", "a b c", "c b a"]
    for length in (4, 12, 25, 60, 61, 150, 700):
        base = [f"w{pick.randrange(200)}" for _ in range(length)]
        for _ in range(9):
            copy = list(base)
            for _ in range(pick.randrange(0, 4)):
                copy[pick.randrange(length)] = f"x{pick.randrange(50)}"
            texts.append(" ".join(copy))
    pick.shuffle(texts)
    return texts


def all_pairs(texts: list[str | None], percent: int) -> dict[int, tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("seed", "percent", "limit"), [(1, 90, 4000), (2, 80, 4000), (3, 90, 4)])
def test_same_as_all_pairs(spark, seed, percent, limit):
    texts = invented_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, set_id string")
    found = similar_sets.link_documents(docs, percent=percent, cluster_limit=limit).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(texts, percent)
    assert len(found) == len(texts)


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_a_signature_and_pass_the_sketches(percent):
    pick = random.Random(5)
    lost, linked = (100 - percent) / 250, 0
    for _ in range(600):
        n = pick.randrange(1, 400)
        base = [f"w{pick.randrange(10**6)}" for _ in range(n)]
        other = [w for w in base if pick.random() > lost] + [f"y{i}" for i in range(pick.randrange(0, 1 + int(n * lost)))]
        a, b = shingle_sets(pa.array([" ".join(base), " ".join(other)]), 1)
        shared = len(set(a.tolist()) & set(b.tolist()))
        if len(a) and len(b) and 100 * shared >= percent * (len(a) + len(b) - shared):
            linked += 1
            assert set(signatures(a, percent).tolist()) & set(signatures(b, percent).tolist())
            sketches = same_length([parity_sketch(a), parity_sketch(b)])
            assert may_link(np.array([len(a), len(b)]), sketches, 0, percent).all()
    assert linked > 300


def test_sketches_tell_unrelated_sets_of_any_size_apart():
    pick = np.random.default_rng(3)
    for n in (100, 1000, 5000, 20000):
        sets = [pick.integers(0, 1 << 63, size, dtype=np.uint64) for size in (n, n, n * 11 // 10)]
        sets.append(np.concatenate([sets[0][n // 20:], sets[1][:n // 20]]))  # a near copy of the first
        linked = may_link(np.array([len(s) for s in sets]), same_length([parity_sketch(s) for s in sets]), 0, 80)
        assert linked.tolist() == [True, False, False, True]


def test_empty_table(spark):
    assert similar_sets.link_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
