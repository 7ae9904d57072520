"""Dropped lines against a plain loop over made-up documents."""

import random

from starmart.llm.line_repeats import drop_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def plain(texts: dict[int, str | None], shortest: int = 10) -> dict[int, tuple[int, int, str]]:
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    lines = {i: (t or "").split("\n") for i, t in texts.items()}
    first = {}
    for i in sorted(lines):
        for line in lines[i]:
            first.setdefault(key(line), i)
    kept = {i: [x for x in found if len(key(x)) < shortest or first[key(x)] == i] for i, found in lines.items()}
    return {i: (len(lines[i]), len(lines[i]) - len(kept[i]), "\n".join(kept[i])) for i in lines}


def found(docs):
    return [(r.doc_id, (r.n_lines, r.n_dropped, r.kept_text)) for r in drop_repeated_lines(docs).collect()]


def test_same_as_a_loop(spark):
    pick = random.Random(5)
    pool = [f"Line {pick.randrange(10**9)} é" for _ in range(60)] + ["", "short", "  ", " " * 12, "ÀB" * 6, "àB" * 6]
    texts = {0: None, 1: "", 2: "\n\n", 3: "a line that is alone\r\n", 4: "x" * 10, 5: "X" * 10 + "\t", 6: "x" * 9}
    for i in range(7, 300):
        lines = [pick.choice(["", " ", "\t"]) + pick.choice([str, str.upper])(pick.choice(pool)) for _ in range(pick.randrange(1, 9))]
        texts[i] = "\n".join(["The very common line.", *lines])
    texts[300] = "\n".join(pick.choice(pool) for _ in range(20_000))
    texts[-5] = "\n".join(["a new line of text"] * 200 + ["The very common line."] * 200)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, line string, row int")
    assert dict(found(docs)) == plain(texts)


def test_repeated_rows_and_missing_ids(spark):
    line = "the same line of text"
    rows = [(1, f"{line}\nb"), (1, f"{line}\nb"), (1, f"a\n{line}"), (2, line), (2, line), (2, f"c\n{line}"), (None, line)]
    result = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(result, key=str) == sorted([
        (1, (2, 0, f"{line}\nb")), (1, (2, 0, f"{line}\nb")), (1, (2, 0, f"a\n{line}")),
        (2, (1, 1, "")), (2, (1, 1, "")), (2, (2, 1, "c")), (None, (1, 0, line))], key=str)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []
