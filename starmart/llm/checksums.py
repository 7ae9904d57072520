"""CRC-32 of many byte ranges at once.

The checksum is linear: a byte's share depends only on the byte and on how many
bytes follow it, so tables of shares replace the loop over bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

LONGEST = 64  # bytes in a range that the tables cover

_ONES = np.uint32(0xFFFFFFFF)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Share of each byte by number of bytes after it, and shift of each register byte by so many zero bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    shares, shifts = [step], [np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]]
    for _ in range(LONGEST + 1):
        shares.append(shares[-1] >> 8 ^ step[shares[-1] & 255])
        shifts.append(shifts[-1] >> 8 ^ step[shifts[-1] & 255])
    return np.stack(shares), np.stack(shifts)


_SHARES, _SHIFTS = _tables()


def _shift(sums: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Registers after ``by`` more zero bytes."""
    flat, at = _SHIFTS.reshape(-1), by * 1024
    return (flat[at + (sums & 255)] ^ flat[at + 256 + (sums >> 8 & 255)]
            ^ flat[at + 512 + (sums >> 16 & 255)] ^ flat[at + 768 + (sums >> 24)])


def range_sums(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each ``raw[start:end]``; the ranges are in order, not empty and apart."""
    sizes = ends - starts
    if not len(sizes):
        return np.zeros(0, np.uint32)
    total = np.cumsum(sizes)
    after = np.repeat(total, sizes) - np.arange(total[-1]) - 1
    data = raw[np.repeat(ends, sizes) - after - 1]
    shares = _SHARES.reshape(-1)[np.minimum(after, LONGEST) * 256 + data]
    out = np.bitwise_xor.reduceat(shares, total - sizes) ^ _shift(np.full(1, _ONES), np.minimum(sizes, LONGEST)) ^ _ONES
    for i in np.flatnonzero(sizes > LONGEST):
        out[i] = zlib.crc32(raw[starts[i]:ends[i]])
    return out


def joined_sums(first: np.ndarray, second: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each range before a space and the range after it.

    ``first`` are the sums of the ranges before; ``second``, ``starts`` and
    ``ends`` are the sums and bounds of those after.
    """
    sizes = ends - starts
    short = np.minimum(sizes, LONGEST)
    space = np.full(1, zlib.crc32(b" "), np.uint32)
    out = _shift(first, short + 1) ^ _shift(space, short) ^ second
    for i in np.flatnonzero(sizes > LONGEST):
        out[i] = zlib.crc32(raw[starts[i]:ends[i]], zlib.crc32(b" ", int(first[i])))
    return out
