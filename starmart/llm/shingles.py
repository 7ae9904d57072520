"""Word-shingle sets of whole texts and their PartEnum signatures."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from starmart.llm.words import Words, mix, range_hashes

GROWTH = 1.5  # ratio of a size band's bounds
SPARE = 4  # one spare group of partitions for so many needed ones
SKETCH_BITS = (1 << 9, 1 << 14)  # shortest and longest sketch


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's distinct ``size``-word shingles as sorted hashes, A-Z lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has an empty set.
    """
    words = Words(texts, lower=True)
    hashes, short = words.windows(size), np.diff(words.first) < size
    out = [np.unique(hashes[a:b - size + 1]) for a, b in zip(words.first[:-1], words.first[1:])]
    for i in np.flatnonzero(short):
        a, b = words.first[i:i + 2]
        out[i] = range_hashes(words.hashes[a:b], np.zeros(1, int), np.full(1, b - a)) if b > a else out[i][:0]
    return out


def set_hash(values: np.ndarray, salt: int = 0) -> int:
    """A 64-bit hash of a set of hashes."""
    return int(mix(mix(values + np.uint64(salt)).sum(dtype=np.uint64, keepdims=True))[0])


@lru_cache(maxsize=1024)
def size_band(band: int) -> tuple[int, int]:
    """The smallest and largest set size of a band; each size lies in one band."""
    low = 1
    for _ in range(band):
        low = max(low + 1, int(low * GROWTH))
    return low, max(low + 1, int(low * GROWTH)) - 1


@lru_cache(maxsize=1024)
def partition_cuts(band: int, percent: int) -> tuple[np.ndarray | None, int]:
    """Inner bounds of a band's hash partitions, three to a group, and the number of spare groups.

    No bounds (None) mean a single partition: partners are equal.
    """
    most = (100 - percent) * 2 * size_band(band)[1] // (100 + percent)
    if most == 0:
        return None, 0
    needed = most // 2 + 1
    spare = needed // SPARE
    parts = 3 * (needed + spare)
    return np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts), spare


def signatures(values: np.ndarray, percent: int) -> np.ndarray:
    """PartEnum signatures of a sorted set of hashes.

    Two sets whose intersection holds at least ``percent`` % of their union
    share a signature. Partners of one size band differ in a bounded number of
    elements. The hash domain is cut into groups of three partitions, so many
    groups that one of them holds at most one difference: two of its three
    partitions are equal, and each pair of partitions is one signature. A set
    also gives the signatures of the next band when a partner can lie there.

    Pairs of partitions with few elements would match unrelated sets. With
    ``s`` spare groups, partners agree in at least ``s + 1`` groups, so each set
    leaves out pairs below a bar that at most ``s`` of its groups fall under.
    Equal pairs hold equally many elements: one that passes the higher bar of
    two partners passes the lower one too, and stays common to both.
    """
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64)
    band = 0
    while size_band(band)[1] < n:
        band += 1
    reaches_next = n * 100 >= size_band(band + 1)[0] * percent
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(values), out=sums[1:])
    out = []
    for b in (band, band + 1) if reaches_next else (band,):
        cuts, spare = partition_cuts(b, percent)
        if cuts is None:
            pairs, counts = sums[-1:], np.full((1, 1), n)
        else:
            at = np.concatenate([[0], np.searchsorted(values, cuts), [n]])
            parts = mix(sums[at[1:]] - sums[at[:-1]]).reshape(-1, 3)
            pairs = (parts + np.roll(parts, 1, axis=1) * np.uint64(3)).ravel()
            counts = np.diff(at).reshape(-1, 3)
            counts = counts + np.roll(counts, 1, axis=1)
        bar = np.partition(counts.min(axis=1), spare)[spare]
        signed = mix(pairs ^ mix(np.arange(len(pairs), dtype=np.uint64) + np.uint64(b << 40)))
        out.append(signed[counts.ravel() >= bar])
    return np.concatenate(out)


def parity_sketch(values: np.ndarray) -> bytes:
    """For each cell of a split of all hashes, whether the set holds an odd number of them.

    Sketches differ in no more bits than the sets differ in elements. There are
    at least as many cells as elements (up to the longest sketch), as fewer could
    not tell unrelated large sets apart.
    """
    n_cells = min(max(SKETCH_BITS[0], 1 << len(values).bit_length()), SKETCH_BITS[1])
    cells = (values & np.uint64(n_cells - 1)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=n_cells) & 1 == 1).tobytes()


def same_length(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, folded to the length of the shortest."""
    words = min(map(len, sketches)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, words), axis=0) for s in sketches])


def may_link(sizes: np.ndarray, sketches: np.ndarray, one: int, percent: int) -> np.ndarray:
    """Which sets can overlap with set ``one`` by ``percent`` %, as far as sizes and sketches tell.

    ``sketches`` has one row of 64-bit words for each set. Never False for a true link.
    """
    differ = np.bitwise_count(sketches ^ sketches[one]).sum(axis=1, dtype=np.int64)
    small, large = np.minimum(sizes, sizes[one]), np.maximum(sizes, sizes[one])
    return (differ * (100 + percent) <= (100 - percent) * (small + large)) & (small * 100 >= large * percent)
