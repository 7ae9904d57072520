"""Byte-level BPE encoding of whole texts with a cache of words."""

from __future__ import annotations

import base64
import re
import struct

import tiktoken

# How texts are cut before merging: contractions, then letters, digits or
# other signs with the space before them, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARKER = "<|endoftext|>"  # the vocabulary's one added token; its id follows the last rank
CACHED_WORDS = 400_000
_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")


class Encoder(dict):
    """Encodes texts to ids (little-endian uint32) with a file of token ranks.

    No token spans the start of a word, so a text is the sum of its words and
    each distinct word is merged once. Texts with runs of white space, which
    do not split that way, are encoded whole. Names of special tokens are
    ordinary text.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens={MARKER: len(ranks)})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._whole(word)
        return ids

    def _whole(self, text: str) -> bytes:
        ids = self._bpe.encode(text, allowed_special={MARKER}) if MARKER in text else self._bpe.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "\0" in text or _SPACE_BEFORE_SPACE.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
