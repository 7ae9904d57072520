"""Surface counts against plain Python, and verdicts on made-up good and bad texts."""

import random
import re
from collections import Counter

from starmart.llm.quality import judge


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark):
    pick = random.Random(4)
    good = [" ".join(pick.choice(["the", "of", "and"]) + f" w{pick.randrange(10**6)}" for _ in range(300)) for _ in range(60)]
    bad = [" $$$ ".join(pick.choice(["the", "and"]) + str(pick.randrange(10**6)) for _ in range(600)) for _ in range(20)]
    odd = [None, "", " \n\t", "a", "a b c d e", "x y\nx y\n\nx y\n", "a " * 60, "a b c d e f g a b c d e f g h", "\xa0   é#",
           "one two three four five six seven eight nine ten one two three four five", "a\x0bb\x0cc\rd"]
    texts = good + bad + odd
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "doc_id long")
    found = {r.doc_id: r for r in judge(docs, trusted).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row, plain = found[i], plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain, text
        assert row.base_failed == (plain[0] < 10 or 100 * plain[4] > 20 * plain[0])
    assert all(found[i].kept for i in range(60)) and not any(found[i].kept for i in range(60, 80))


def test_without_rows_or_trusted_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert judge(none, none).collect() == []
    one = spark.createDataFrame([(1, "a b c d e f g h i j k")], "doc_id long, text string")
    assert judge(one, none).first().kept
