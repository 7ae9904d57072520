"""Exact copies against grouping by the normalised text itself."""

import hashlib
import random
import re

from starmart.llm.exact_copies import LONGEST, chunks, exact_copies


def test_same_as_grouping_texts(spark):
    pick = random.Random(3)
    long = [" ".join(f"w{pick.randrange(999)}" for _ in range(20_000)) for _ in range(3)]
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\nb", " a b", "a b ", "a b", *long, long[0].replace(" ", "\n"),
             long[1] + "x", "x" + long[1], long[2] + " ", "z" * 200_000, "z" * 200_001, "z" * 200_000]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(4, "a b", False)]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string, kept boolean")).collect()
    groups: dict[str, list[int]] = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    expected = [(i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert sum(r.kept for r in found) == len(groups)
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_chunks_join_to_the_data_and_survive_an_insertion():
    data = b" ".join(b"%d" % (i * i) for i in range(60_000))
    cut = chunks(data)
    assert b"".join(cut) == data and max(map(len, cut)) <= LONGEST
    changed = chunks(data[:1000] + b"new" + data[1000:])
    assert len(set(changed) - set(cut)) <= 2


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
