"""Packed sequences hold every token once, in full sequences of neighbours."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import hilbert_keys, narrow, pack, tokenised, widened
from starmart.llm.tokens import Encoder

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
ODD_TEXTS = [None, "", " ", "a", "a b", "a  b", " a b ", "a \n b\n\nc", "don't stop 12,5 %", " x   y", "\0 a",
             "<|endoftext|> as text", "in<|endoftext|>side, and <|endoftext|>", "a  <|endoftext|>  b<|endoftext",
             "über 世界 \U0001F600", "tab\tand \t more  ", "word " * 3000]


def plain_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_encoder_agrees_with_the_tokenizer(text):
    assert np.frombuffer(Encoder(RANKS).encode(text), "<u4").tolist() == plain_ids(text)


@pytest.mark.parametrize("repeat", [1, 40])
def test_every_token_lies_in_one_piece(spark, repeat):
    texts = dict(enumerate(ODD_TEXTS * repeat))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, length int")
    pieces = pack(docs, RANKS).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    plain = {t: [*plain_ids(t), 0] for t in ODD_TEXTS}
    for doc_id, text in texts.items():
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == plain[text]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(plain[text])}
    sizes = []
    for number in range(len(by_sequence)):
        end = 0
        for offset, length in sorted(by_sequence[number]):
            assert offset == end
            end += length
        sizes.append(end)
    full = sum(sizes) // 1024
    assert sizes[:full] == [1024] * full
    assert all(s & (s - 1) == 0 for s in sizes)


def test_ids_are_kept_in_two_bytes_where_they_fit(spark):
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    assert all(len(r.ids) == 2 * r.doc_tokens for r in tokenised(docs, RANKS, 0).collect())
    for ids in ([0], [1, 65535], [7, 65536]):
        plain = np.array(ids, "<u4").tobytes()
        assert widened(narrow(plain), len(ids)) == plain


def test_neighbours_on_the_curve_are_neighbours_in_space():
    side = np.arange(8)
    points = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_keys(points, bits=3)
    assert sorted(keys.tolist()) == list(range(512))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1)
    assert steps.max() == 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []
