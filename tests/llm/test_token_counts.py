"""Document lengths in small token files against a plain split."""

import numpy as np
import pytest

from starmart.llm.token_counts import document_lengths


@pytest.mark.parametrize("block", [1, 3, 7, 1 << 20])
def test_same_as_a_plain_split(spark, tmp_path, block):
    files = {"a": [5, 6, 0, 0, 7, 0], "b": [1, 2, 3, 4, 5, 6, 7, 8, 9], "c": [], "d": [0], "e": [1] * 20 + [0, 3]}
    expected = []
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
        start = number = 0
        for at, value in enumerate([*ids, None]):
            if value == 0 or value is None and start < len(ids):
                expected.append((name, number, start, at - start, value == 0))
                start, number = at + 1, number + 1
    found = document_lengths(spark, str(tmp_path), separator=0, block_ids=block).collect()
    assert sorted((r.file.rsplit("/", 1)[1], *tuple(r)[1:]) for r in found) == expected


def test_a_file_of_more_than_two_gigabytes(spark, tmp_path):
    size = (1 << 31) + 10  # bytes; all but the last ids are a hole in the file
    with open(tmp_path / "large ids", "wb") as file:
        file.seek(size - 6)
        file.write(np.array([7, 9, 7], "<u2").tobytes())
    found = document_lengths(spark, str(tmp_path), separator=9, block_ids=1 << 24).collect()
    ids = size // 2
    assert [tuple(r)[1:] for r in found] == [(0, 0, ids - 2, True), (1, ids - 1, 1, False)]
