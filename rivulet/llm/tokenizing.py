"""Byte-pair encoding of many texts, each distinct word encoded once.

A byte-level tokenizer first cuts a text into words, marks and white space, and
encodes each of these on its own.  Many of its cuts show in the bytes alone, so a
block of texts is cut there, and a corpus repeats most of the pieces.  Their ids
are kept in a table of fixed size; only pieces not found there are encoded.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from rivulet.llm.textarrays import Texts, span_hashes, spread

SLOTS = 1 << 20
POOL = 1 << 22

#: What a byte may be, as bits: the start of a visible character that can't be Unicode
#: white space; visible ASCII; an ASCII letter; an ASCII mark; a space; a line feed; the
#: first byte of the letters U+00C0 to U+00FF; the second byte of two signs among those.
VISIBLE, ASCII, LETTER, MARK, SPACE, LINE, LATIN, SIGN = (1 << k for k in range(8))
KINDS = np.zeros(256, np.uint8)
KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = VISIBLE
KINDS[0x21:0x7F] |= ASCII | MARK
KINDS[0x30:0x3A] ^= MARK
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] ^= LETTER | MARK
KINDS[[0x20, 0x0A, 0xC3, 0x97, 0xB7]] |= np.array([SPACE, LINE, LATIN, SIGN, SIGN], np.uint8)
#: The character that stands for each byte in the tokenizer's vocabulary: itself
#: where it can be seen, else the next one from U+0100 on.
SEEN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
STANDS_FOR = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in SEEN)}


def tokenizer_json(path: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the tasks.  ``path`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _cuts(data: np.ndarray) -> np.ndarray:
    """Places where the tokenizer is sure to cut, whatever else the text holds."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) < 3:
        return cut
    kinds = KINDS[data]
    one, two, three = kinds[:-2], kinds[1:-1], kinds[2:]
    has = lambda kind, bit: (kind & bit) != 0
    cut[: len(data) - 1] = has(kinds[:-1], SPACE) & has(kinds[1:], VISIBLE)
    letter = has(two, LETTER) | has(one, LATIN) & ~has(two, SIGN)
    cut[2 : len(data)] |= letter & has(three, MARK | LINE) | has(two, ASCII) & has(three, LINE) | has(one, ASCII) & has(two, LINE) & has(three, VISIBLE)
    return cut


class Encoder:
    """Encodes blocks of texts with a byte-level BPE tokenizer.  The strings of special
    tokens are ordinary text."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.first = np.zeros(SLOTS, np.int32)
        self.count = np.zeros(SLOTS, np.int32)
        self.pool = np.zeros(POOL, np.uint32)
        self.used = 0

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode()
        if text.isalpha() or text[:1] == " " and text[1:].isalpha():  # one word: no cut inside
            return [x.id for x in self.tokenizer.model.tokenize(piece.decode("latin-1").translate(STANDS_FOR))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each piece lie in the pool, and how many there are."""
        ids = [self._ids(x) for x in pieces]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for x in ids for i in x), np.uint32, int(count.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[: self.used], np.zeros(len(flat) + POOL, np.uint32)])
        self.pool[self.used : self.used + len(flat)] = flat
        first = self.used + np.cumsum(count) - count
        self.used += len(flat)
        return first, count

    def encode(self, texts: Texts, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each row's ids; ``end_id`` is appended to every row."""
        data, offsets = texts
        if self.used > POOL:
            self._forget()
        cut = _cuts(data)
        cut[offsets] = True
        cut[len(data)] = False
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data)) if len(start) else start
        hashes = span_hashes(data, start, end, lower=False)
        slot = (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)
        first, count = self.first[slot].astype(np.int64), self.count[slot].astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            keys, at, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            raw = data.tobytes()
            f, c = self._learn([raw[start[i] : end[i]] for i in new[at]])
            first[new], count[new] = f[inverse], c[inverse]
            to = slot[new[at]]
            self.keys[to], self.first[to], self.count[to] = keys, f, c
            # two new pieces may share a slot: the last one written holds all three values
        ids = self.pool[spread(first, count)]
        sums = np.concatenate([[0], np.cumsum(count)])
        ends = sums[np.searchsorted(start, offsets)]
        if end_id is not None:
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
        return ids, ends


@lru_cache(1)
def encoder(content: str) -> Encoder:
    """The worker's encoder, which later tasks use again with all that it has learned."""
    return Encoder(content)
