"""Sets of word shingles, hashed for whole batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to about this many bytes, and longer ones in pieces of so many.
CHUNK_BYTES = 1 << 17
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = 0x9E3779B97F4A7C15
_random = np.random.default_rng(20240229)
LETTERS = _random.integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray, factor: int = 0xFF51AFD7ED558CCD) -> np.ndarray:
    """Spread every bit of 64-bit ``values`` over all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(factor)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53) ^ (values >> np.uint64(32))


def powers(base: int) -> np.ndarray:
    factors = np.full(CHUNK_BYTES + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


#: Powers of the base and of its inverse, for all places in a piece.
UP, DOWN = powers(BASE), powers(pow(BASE, -1, 2 ** 64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each word of the texts that ``offsets`` cut from ``data``.

    Words are what lies between ASCII white space, with A-Z in lower case. A hash is a sum over the
    word's letters, so one that lies in several pieces is added up from them.
    """
    sums, begins = [], []
    open_length = 0                              # letters so far of a word that reaches the piece's end
    for at in range(0, len(data), CHUNK_BYTES):
        piece = LOWER[data[at:at + CHUNK_BYTES]]
        word = (piece != 32) & ((piece < 9) | (piece > 13))
        edge = np.zeros(len(piece) + 1, dtype=bool)
        edge[offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(piece), side="right")] - at] = True
        starts = np.flatnonzero(word & (edge[:-1] | ~np.concatenate([[False], word[:-1]])))
        ends = np.flatnonzero(word & (edge[1:] | ~np.concatenate([word[1:], [False]]))) + 1
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(LETTERS[piece] * UP[:len(piece)], out=total[1:])
        found = (total[ends] - total[starts]) * DOWN[starts]
        goes_on = bool(open_length) and bool(word[0]) and not edge[0]
        if goes_on:
            sums[-1][-1:] += found[:1] * np.uint64(pow(BASE, open_length, 2 ** 64))
        open_length = (open_length if goes_on and len(starts) == 1 else 0) + int(ends[-1] - starts[-1]) if word[-1] else 0
        if len(starts) > goes_on:
            sums.append(found[goes_on:])
            begins.append(starts[goes_on:] + at)
    if not sums:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    return mix(np.concatenate(sums)), np.searchsorted(offsets, np.concatenate(begins), side="right") - 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of ``width`` words of each text, as ``word_hashes``; a shorter text is one shingle."""
    words, text = word_hashes(data, offsets)
    n = len(words) - width + 1
    hashes, owner = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    if n > 0:
        hashes = sum(words[i:i + n] * PLACES[i] for i in range(width))
        whole = text[:n] == text[width - 1:]
        hashes, owner = hashes[whole], text[:n][whole]
    counts = np.bincount(text, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        sums = np.array([np.append(words[first[t]:first[t] + counts[t]] * PLACES[:counts[t]], PLACES[-counts[t]]).sum()
                         for t in short], dtype=np.uint64)
        hashes, owner = np.concatenate([hashes, sums]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        hashes, owner = hashes[order], owner[order]
    return mix(hashes), owner


def shingled(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For successive groups of ``texts``: the first one's number, all shingles, where each text's begin.

    Nulls count as empty texts; the last array has one more entry than there are texts.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        cut = offsets[at:to + 1]
        hashes, owner = shingle_hashes(data[cut[0]:cut[-1]], cut - cut[0], width)
        yield at, hashes, np.searchsorted(owner, np.arange(to - at + 1))
        at = to
