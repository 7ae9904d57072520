"""Weights, scores and ranks against a plain loop over made-up documents; the sort against sorted()."""

import hashlib
import math
import random
import re
import zlib

import pytest

from starmart.llm.radix import with_rank
from starmart.llm.resampling import resample


def plain(docs, target):
    def features(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(words), [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    def count(texts):
        out = [0] * 10000
        for t in texts:
            for b in features(t)[1]:
                out[b] += 1
        return out

    s, t = count(d[1] for d in docs), count(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    out, able = {}, []
    for doc_id, text in docs:
        n, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_same_as_a_loop(spark):
    pick = random.Random(3)
    words = ["The", "über", "a1", "x" * 70, "Y" * 300, "of", "日本", "rock-and-roll", "b.c", "z"] + [f"w{i}" for i in range(200)]
    docs = [(0, None), (1, ""), (2, " . "), (3, "One"), (-4, "one " * 20), (2**62, "one " * 19 + "(two)")]
    docs += [(i, " ".join(pick.choices(words, k=pick.randrange(1, 60)))) for i in range(10, 400)]
    target = [None, "The w1 w2 über x w3 " * 20, "日本 " * 9]
    found = resample(spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, rank int, n int"),
                     spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r[0]: list(r[1:]) for r in found} == plain(docs, target)
    assert len(found) == len(docs)


def test_missing_ids_repeats_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "word " * 30), (5, "word " * 30), (5, "word " * 30), (5, "word " * 30)], "doc_id long, text string")
    none = docs.limit(0)
    assert sorted(r["rank"] or 0 for r in resample(docs, none).collect()) == [0, 0, 0, 1]
    assert resample(none, docs).collect() == []


@pytest.mark.parametrize("n", [1, 3000])
def test_radix_sort(spark, n):
    pick = random.Random(n)
    rows = [(pick.randrange(-3, 3), pick.choice([0, 2**63 - 1, -2**63, pick.randrange(-2**63, 2**63)]), i) for i in range(n)]
    found = with_rank(spark.createDataFrame(rows, "a long, b long, i long").repartition(5), {"a": True, "b": False}).collect()
    assert [r["rank"] for r in sorted(found, key=lambda r: r["rank"])] == list(range(1, n + 1))
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r["rank"])] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (-r[0], r[1]))
