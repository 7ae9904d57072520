"""Subword encoding with a unigram model: the most likely split of each text.

Pieces lie in a double-array trie. All words of a batch are searched at once,
and a Viterbi pass finds each word's split with the highest sum of log scores.
Characters without a piece become byte pieces, so every text decodes to itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.words import slices

MARK = "▁"  # stands for a space
BYTE_PENALTY = 10.0  # how far a byte piece scores below the rarest piece
CACHED_WORDS = 400_000
UNIT = re.compile(f"{MARK}*[^{MARK}]*")


@dataclass(frozen=True)
class Vocabulary:
    """Byte strings and log scores by id, the ids of the 256 byte pieces, and the trie."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    piece_at: np.ndarray


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trie of ``pieces``: state ``s`` goes by byte ``c`` to ``base[s] + c`` if that slot's owner is ``s``."""
    base, owner, piece_at = (np.full(1 << 20, v, np.int32) for v in (0, -1, -1))
    owner[0] = 0
    free, waiting = 1, [(0, 0, sorted(pieces))]
    while waiting:
        state, depth, words = waiting.pop()
        if len(words[0]) == depth:
            piece_at[state] = pieces[words[0]]
            words = words[1:]
        if not words:
            continue
        branches: dict[int, list[bytes]] = {}
        for word in words:
            branches.setdefault(word[depth], []).append(word)
        codes = np.fromiter(branches, np.int64)
        while owner[free] >= 0:
            free += 1
        at, tried = 0, free
        while not at:  # the first place where every branch finds its slot free
            places = np.flatnonzero(owner[tried:tried + 4096] < 0) + tried - codes[0]
            places = places[places > 0]
            fits = (owner[places[:, None] + codes] < 0).all(1)
            at = int(places[fits.argmax()]) if fits.any() else 0
            tried += 4096
        if at + 8192 > len(owner):
            base, owner, piece_at = (np.concatenate([x, np.full(len(x), v, np.int32)])
                                     for x, v in ((base, 0), (owner, -1), (piece_at, -1)))
        base[state] = at
        owner[at + codes] = state
        waiting += [(at + code, depth + 1, branch) for code, branch in branches.items()]
    used = int(np.flatnonzero(owner >= 0)[-1]) + 257
    return base[:used], owner[:used], piece_at[:used]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces of a SentencePiece model. Its order is by frequency, so log scores follow Zipf's law."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [b""] * len(ids)
    scores = np.zeros(len(pieces))
    for i in plain:
        pieces[i] = model.id_to_piece(i).encode()
        scores[i] = -np.log(2 - model.get_score(i))
    for value, i in enumerate(byte_ids):
        pieces[i] = bytes([value])
    trie = double_array({pieces[i]: i for i in plain})
    return Vocabulary(pieces, scores, byte_ids, *trie)


def best_splits(words: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """The ids of each word's most likely split; of equal splits, the one with the longest last piece."""
    v = vocabulary
    coded = [w.encode() for w in words]
    lengths = np.array([len(c) for c in coded])
    data = np.frombuffer(b"".join(coded), np.uint8).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(lengths)])
    stop = np.repeat(first[1:], lengths)
    # All pieces that start anywhere, by walking the trie from every byte at once.
    begin, state, depth = np.arange(len(data)), np.zeros(len(data), np.int64), 0
    found = []
    while len(begin):
        inside = begin + depth < stop[begin]
        begin, state = begin[inside], state[inside]
        after = v.base[state] + data[begin + depth]
        known = (v.owner[after] == state) & (v.base[state] > 0)
        begin, state, depth = begin[known], after[known], depth + 1
        hit = v.piece_at[state] >= 0
        found.append((begin[hit], np.full(hit.sum(), depth), v.piece_at[state[hit]]))
    starts, sizes, ids = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
    # A byte edge wherever one byte is not itself a piece.
    alone = np.ones(len(data), bool)
    alone[starts[sizes == 1]] = False
    extra = np.flatnonzero(alone)
    starts, sizes = np.concatenate([starts, extra]), np.concatenate([sizes, np.ones(len(extra), int)])
    score = np.concatenate([v.scores[ids], np.full(len(extra), v.scores.min() - BYTE_PENALTY)])
    ids = np.concatenate([ids, v.byte_ids[data[extra]]]).astype(np.int64)
    # Viterbi: one step for each distance from the words' starts.
    word = np.repeat(np.arange(len(words)), lengths)
    place = starts + sizes - first[word[starts]]
    order = np.lexsort((starts, starts + sizes, place))
    starts, sizes, ids, score, place = (x[order] for x in (starts, sizes, ids, score, place))
    slot = first[:-1] + np.arange(len(words))  # each word has one slot more than bytes
    best, back = np.zeros(len(data) + len(words)), np.zeros(len(data) + len(words), np.int64)
    source, target = starts + word[starts], starts + sizes + word[starts]
    bounds = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]])) if len(place) else [0]
    for a, b in zip(bounds[:-1], bounds[1:]):
        value = best[source[a:b]] + score[a:b]
        new = np.flatnonzero(np.concatenate([[True], target[a + 1:b] != target[a:b - 1]]))
        top = np.maximum.reduceat(value, new)
        winner = np.flatnonzero(value == np.repeat(top, np.diff(np.append(new, b - a))))
        to = target[a:b][winner]
        best[to[::-1]], back[to[::-1]] = value[winner[::-1]], a + winner[::-1]
    out = []
    for at, end in zip(slot.tolist(), (slot + lengths).tolist()):
        split = []
        while end > at:
            edge = back[end]
            split.append(ids[edge])
            end = source[edge]
        out.append(np.array(split[::-1], np.int32))
    return out


def _replace(rows: DataFrame, old: str, new: str, work: Callable) -> DataFrame:
    """Apply ``work``, which drops column ``old`` and appends column ``new``."""
    return rows.mapInArrow(work, T.StructType([*rows.drop(old).schema, *T.StructType.fromDDL(new)]))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ids (array, null for a null text) in place of text.

    A space is put before the text and every space becomes a marker. Pieces
    have markers at their start only, so each distinct word is split once.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [None if t is None else UNIT.findall((MARK + t.replace(" ", MARK)) if t else "")[:-1]
                         for t in part.column("text").to_pylist()]
                if len(known) > CACHED_WORDS:
                    known = {}
                new = list({w for t in texts if t for w in t} - known.keys())
                known.update(zip(new, best_splits(new, vocabulary)) if new else ())
                ids = [None if t is None else np.concatenate([known[w] for w in t]) if t else np.zeros(0, np.int32)
                       for t in texts]
                yield part.drop_columns("text").append_column("ids", pa.array(ids, pa.list_(pa.int32())))

    return _replace(docs.drop("ids"), "text", "ids array<int>", rows)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with text in place of ids: markers become spaces, the first one goes."""
    pieces = [p.replace(MARK.encode(), b" ") for p in vocabulary.pieces]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                texts = [None if not i.is_valid else
                         b"".join(map(pieces.__getitem__, i.values.to_numpy().tolist())).decode(errors="replace")[1:]
                         for i in part.column("ids")]
                yield part.drop_columns("ids").append_column("text", pa.array(texts, pa.string()))

    return _replace(encoded.drop("text"), "ids", "text string", rows)


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and hash of each document's ids, and whether they decode to its text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = encode(docs.select("doc_id", "text", F.crc32("text").alias("crc32")), vocabulary)
    ids = ids.select("doc_id", "crc32", "ids", F.size("ids").alias("n_tokens"), F.xxhash64("ids").alias("ids_hash"))
    return decode(ids, vocabulary).select(
        "doc_id", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_tokens")).alias("n_tokens"), "ids_hash",
        F.col("crc32").eqNullSafe(F.crc32("text")).alias("round_trip"))
