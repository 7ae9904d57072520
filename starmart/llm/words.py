"""Vectorised word hashing over Arrow string columns.

A word is a run of characters other than ASCII white space (space and the five
control characters from tab to carriage return). All hashes are 64-bit and
depend only on the bytes hashed, so they agree between tasks, runs and
machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 1 << 22:  # tables for rare, very long texts are not kept
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``codes[start:end]``; equal content gives equal hashes."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_RADIX, len(codes)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_INVERSE, len(codes) + 1)[starts]
               + (ends - starts).astype(np.uint64))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and each row's offsets (null: empty)."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_bounds(raw: np.ndarray, at: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in texts that begin at ``at``; ``apart`` tells which bytes part words."""
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = ~apart[raw]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    joints = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]  # a word ends with its text
    begins[joints] = solid[1:-1][joints]
    ends[joints - 1] = solid[1:-1][joints - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


class Words:
    """The words of a column of texts: hashes, byte ranges, and each text's first word."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw, at = text_buffer(texts)
        self.raw = LOWER[raw] if lower else raw
        self.starts, self.ends = word_bounds(raw, at, IS_SPACE)
        self.hashes = range_hashes(_BYTE_CODES[self.raw], self.starts, self.ends)
        self.first = np.searchsorted(self.starts, at)

    def windows(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; only valid inside one text."""
        n = len(self.hashes)
        starts = np.arange(max(0, n - size + 1))
        out = np.zeros(n, np.uint64)
        out[:len(starts)] = range_hashes(self.hashes, starts, starts + size)
        return out


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 20,
           rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of at most ``rows`` rows and about ``most`` bytes of ``column``.

    Work arrays are a small multiple of a run, so memory stays bounded by the
    longest single text. A null column type counts as all null.
    """
    texts = batch.column(column)
    if pa.types.is_null(texts.type) or not len(texts):
        yield batch
        return
    _, at = text_buffer(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(at, at[start] + most, "right")) - 1)
        end = min(end, start + rows)
        yield batch.slice(start, end - start)
        start = end
