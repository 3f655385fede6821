"""Hashed word shingles of whole texts, computed for a batch of texts at a time.

Words are runs of characters other than space and the controls 0x09-0x0D, after A-Z
are lower-cased. A text's shingles are its distinct runs of ``width`` words; a text with
fewer words has its whole word sequence as its only shingle; one without words (or a null
text) has none. Shingles are 64-bit hashes: two different shingles of a pair of
texts collide with a chance of about 2**-64 times the number of shingle pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_WORD_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1

_is_space = np.zeros(256, dtype=bool)
_is_space[[0x20, *range(0x09, 0x0E)]] = True
# One fixed random 64-bit value for each byte; A-Z share those of a-z.
_byte_value = np.random.RandomState(20240607).randint(0, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_byte_value[ord("A") : ord("Z") + 1] = _byte_value[ord("a") : ord("z") + 1]
_byte_value[_is_space] = 0


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them; null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes for which ``inside`` (by byte value) holds, within texts."""
    inside = inside[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes; A-Z count as a-z."""
    # A polynomial over the bytes; dividing by the power at the span's start makes it independent of its place.
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_value[data] * _powers(_WORD_BASE, len(data)), out=total[1:])
    inverse = _powers(pow(_WORD_BASE, -1, 1 << 64), len(data))
    return _mixed((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and for each text the position of its first word among them."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_spans(data, offsets, ~_is_space)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5, block_bytes: int = 1 << 20) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, as unsigned 64-bit integers."""
    data, offsets = text_bytes(texts)
    out: list[np.ndarray] = []
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        part = offsets[first : last + 1]
        out += _sets_of_block(data[part[0] : part[-1]], part - part[0], width)
        first = last
    return out


def _sets_of_block(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    words, first = word_hashes(data, offsets)
    rolled = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    weights = _powers(_SHINGLE_BASE, width)
    for k in range(width):
        rolled += words[k : k + len(rolled)] * weights[k]
    rolled = _mixed(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            found = np.sort(rolled[a : b - width + 1])
            keep = np.ones(len(found), dtype=bool)
            keep[1:] = found[1:] != found[:-1]
            sets.append(found[keep])
        elif b > a:
            short = (words[a:b] * weights[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(_mixed(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
