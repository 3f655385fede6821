"""Cutting texts into pieces that a byte-level BPE tokenizer treats independently.

A byte-level tokenizer first splits a text by a pattern in which a token never holds a
white-space character after another character.  So a text may be cut before any space that
follows a character other than white space: encoding the pieces one by one gives the
tokens of the whole text.  Pieces repeat a lot, so each distinct one is encoded once.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space of any script, and the separators some libraries count as such.
_SPACES = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
_AFTER_SPACE = rf"(^|[{_SPACES}]) "
_BOUNDARY = rf"([^{_SPACES}]) "
# Characters that may mark a cut; one that no text of the batch holds is taken.
_MARKS = [chr(c) for c in (*range(1, 9), *range(0xFDD0, 0xFDF0))]


def byte_batches(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about equal size: no more than ``most_bytes``, or one text."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield texts.slice(first, last - first)
        first = last


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts in order, and the position of each text's first piece.

    Joined, the pieces of a text are the text.  Null counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    for mark in _MARKS:
        if not pc.any(pc.match_substring(texts, mark)).as_py():
            # Most texts have no space after other white space, so plain replacement does for them.
            mixed = pc.match_substring_regex(texts, _AFTER_SPACE)
            marked = pc.replace_substring(texts, " ", f"{mark} ")
            if pc.any(mixed).as_py():
                careful = pc.replace_substring_regex(texts.filter(mixed), _BOUNDARY, rf"\1{mark} ")
                marked = pc.replace_with_mask(marked, mixed, careful)
            lists = pc.split_pattern(marked, mark)
            return lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return texts, np.arange(len(texts) + 1)


_kept: list = []


def kept_in_worker(load: Callable) -> Callable:
    """Decorate ``load`` so that each Python worker calls it once for each argument, until :func:`release_kept`."""
    cached = lru_cache(maxsize=2)(load)
    _kept.append(cached)
    return cached


def release_kept() -> None:
    """Free the vocabularies and caches that earlier jobs left in this Python worker, which Spark uses again."""
    if any(cached.cache_info().currsize for cached in _kept):
        for cached in _kept:
            cached.cache_clear()
        gc.collect()
        pa.default_memory_pool().release_unused()


class PieceCache:
    """What an encoder made of the pieces seen lately, by piece.

    Holds two generations of at most ``size`` pieces each, so memory is bounded and
    frequent pieces stay.
    """

    def __init__(self, encode: Callable[[list[str]], list], size: int = 200_000):
        self.encode, self.size = encode, size
        self.recent: dict[str, object] = {}
        self.older: dict[str, object] = {}

    def __call__(self, pieces: list[str]) -> list:
        """The encoder's result for each of the distinct ``pieces``."""
        recent, older = self.recent, self.older
        missing = [p for p in pieces if p not in recent]
        if missing:
            new = [p for p in missing if p not in older]
            found = dict(zip(new, self.encode(new), strict=True)) if new else {}
            found |= {p: older[p] for p in missing if p in older}
            if len(recent) + len(found) > self.size:
                out = [found[p] if p in found else recent[p] for p in pieces]
                self.older, self.recent = recent, {p: v for p, v in found.items() if len(found) <= self.size}
                return out
            recent |= found
        return [recent[p] for p in pieces]
