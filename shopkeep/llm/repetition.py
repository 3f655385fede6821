"""Finding stretches of text that repeat a few words over and over.

A run is a stretch of words with a period: words one period apart are the same.  Repeats are caught
while words are appended, by one catcher for each power of two.  The catcher of size 2**k holds the
last completed block of 2**k words.  Each appended word completes a suffix of that length, which is
compared with the catcher; if they are equal, their distance is a period between 2**k and
2**(k+1).  A run of four periods or more covers a whole block of its size and the copy after it, so
it is sure to be caught.  Catches that lie side by side at one distance merge into a run, which then grows
both ways up to the first word that breaks the period.

All appended words of a batch of texts are compared at once.  Suffixes are compared by fingerprints, which cost
the same for every length; the runs found are confirmed word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopkeep.llm.pieces import byte_batches
from shopkeep.llm.tables import free_name

BATCH_BYTES = 1 << 20
LEAST_EXPONENT = 4  # periods in a run; the catchers rely on it
_BASE = 0xC2B2AE3D27D4EB4F


@dataclass
class Runs:
    """Runs of a sequence: first word, number of words and smallest period of each."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class Fingerprints:
    """Fingerprints of all stretches of a sequence of numbers."""

    def __init__(self, items: np.ndarray):
        values = (items.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xBF58476D1CE4E5B9)
        values ^= values >> np.uint64(32)
        power, inverse = (np.full(len(items) + 1, base, dtype=np.uint64) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
        power[0] = inverse[0] = 1
        np.multiply.accumulate(power, out=power)
        self.inverse = np.multiply.accumulate(inverse)
        self.total = np.zeros(len(items) + 1, dtype=np.uint64)
        np.cumsum(values * power[:-1], out=self.total[1:])

    def of(self, start: np.ndarray, length: int) -> np.ndarray:
        """The fingerprints of the stretches of ``length`` that begin at ``start``."""
        return (self.total[start + length] - self.total[start]) * self.inverse[start]

    def of_all(self, length: int) -> np.ndarray:
        """The fingerprints of all stretches of ``length``, in order."""
        return (self.total[length:] - self.total[: len(self.total) - length]) * self.inverse[: len(self.total) - length]


def _catches(prints: Fingerprints, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a completed block of ``size`` words comes again before twice its length has passed, and after how many words."""
    suffixes = prints.of_all(size)
    rows = -(-len(suffixes) // size)
    padded = np.zeros(rows * size, dtype=np.uint64)
    padded[: len(suffixes)] = suffixes
    padded = padded.reshape(rows, size)
    block, after = np.nonzero(padded[1:] == padded[:-1, :1])
    period = size + after
    inside = block * size + period < len(suffixes)
    return block[inside] * size, period[inside]


def _covered(start: np.ndarray, end: np.ndarray, known: list[Runs]) -> np.ndarray:
    """Whether each stretch lies inside a known run."""
    starts = np.concatenate([r.start for r in known])
    order = np.argsort(starts, kind="stable")
    furthest = np.maximum.accumulate(np.concatenate([r.start + r.length for r in known])[order])
    before = np.searchsorted(starts[order], start, side="right")
    return np.append(-1, furthest)[before] >= end


def _grow(prints: Fingerprints, start: np.ndarray, end: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Move both ends of stretches that equal the words one period later as far as that holds, by less than ``2 * size``."""
    count = len(prints.total) - 1
    while size:
        at = np.flatnonzero(start >= size)
        start[at[prints.of(start[at] - size, size) == prints.of(start[at] - size + period[at], size)]] -= size
        at = np.flatnonzero(end + period + size <= count)
        end[at[prints.of(end[at], size) == prints.of(end[at] + period[at], size)]] += size
        size //= 2
    return start, end


def _confirmed(items: np.ndarray, found: Runs) -> Runs:
    """``found`` after comparing all words; a run is cut where fingerprints were equal by chance."""
    compared = found.length - found.period
    offset = np.cumsum(compared) - compared
    at = np.repeat(found.start - offset, compared) + np.arange(int(compared.sum()))
    differs = np.flatnonzero(items[at] != items[at + np.repeat(found.period, compared)])
    # Stretches without a difference, each with the run that it belongs to.
    run = np.concatenate([np.arange(len(offset)), np.searchsorted(offset, differs, side="right") - 1])
    first = np.concatenate([offset, differs + 1])
    order = np.lexsort((first, run))
    run, first = run[order], first[order]
    end = np.append(first[1:] - 1, 0)
    last_of_run = np.append(run[1:] != run[:-1], True)
    end[last_of_run] = (offset + compared)[run[last_of_run]]
    start, period = found.start[run] + first - offset[run], found.period[run]
    length = end - first + period
    keep = length >= LEAST_EXPONENT * period
    return Runs(start[keep], length[keep], period[keep])


def find_runs(items: np.ndarray, longest: int | None = None) -> Runs:
    """All runs of four periods or more in a sequence of numbers, by start and period.

    Each has its smallest period, and no neighbour could be added to it.  ``longest`` is a length that no run exceeds.
    """
    prints, known, size = Fingerprints(items), [], 1
    while LEAST_EXPONENT * size <= min(longest or len(items), len(items)):
        start, period = _catches(prints, size)
        if known and len(start):
            # Multiples of a smaller period are caught again inside its run.
            new = ~_covered(start, start + period + size, known)
            start, period = start[new], period[new]
        if len(start):
            order = np.lexsort((start, period))
            start, period = start[order], period[order]
            first = np.flatnonzero(np.append(True, (np.diff(start) != size) | (np.diff(period) != 0)))
            last = np.append(first[1:], len(start)) - 1
            period = period[first]
            begin, end = _grow(prints, start[first], start[last] + size, period, size)
            long = end - begin + period >= LEAST_EXPONENT * period
            if long.any():
                known.append(_confirmed(items, Runs(begin[long], (end - begin + period)[long], period[long])))
        size *= 2
    if not known:
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none)
    found = Runs(*(np.concatenate([getattr(r, name) for r in known]) for name in ("start", "length", "period")))
    order = np.lexsort((found.period, found.length, found.start))
    found = Runs(found.start[order], found.length[order], found.period[order])
    # Where fingerprints were equal by chance, a run may have been found again by a multiple of its period.
    new = np.append(True, (np.diff(found.start) != 0) | (np.diff(found.length) != 0))[: len(order)]
    order = np.flatnonzero(new)[np.lexsort((found.period[new], found.start[new]))]
    return Runs(found.start[order], found.length[order], found.period[order])


def runs_of_texts(texts: pa.Array, least_words: int) -> Iterator[tuple[Runs, str]]:
    """For each text, its runs of ``least_words`` or more, and its words without the repeats, joined by spaces."""
    # Splitting bytes cuts at space and 0x09-0x0D only.
    words = [(text or "").encode().split() for text in texts.to_pylist()]
    # One item between texts that equals no other keeps runs from crossing.
    count = np.array([len(w) for w in words], dtype=np.int64)
    first = np.cumsum(count + 1) - (count + 1)
    codes = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode().indices.to_numpy()
    items = np.full(int((count + 1).sum()), -1, dtype=np.int64)
    items[np.arange(len(codes)) + np.repeat(np.arange(len(words)), count)] = codes
    items[first + count] = len(codes) + np.arange(len(words))
    found = find_runs(items, int(count.max(initial=0)))
    keep = found.length >= least_words
    found = Runs(found.start[keep], found.length[keep], found.period[keep])
    dropped = np.zeros(len(items) + 1, dtype=np.int64)
    np.add.at(dropped, found.start + found.period, 1)
    np.add.at(dropped, found.start + found.length, -1)
    kept = np.cumsum(dropped) == 0
    at = np.searchsorted(found.start, np.append(first, len(items)))
    for i, own in enumerate(words):
        a, b = at[i], at[i + 1]
        if a < b:
            own = [w for w, k in zip(own, kept[first[i] : first[i] + count[i]], strict=True) if k]
        yield Runs(found.start[a:b] - first[i], found.length[a:b], found.period[a:b]), b" ".join(own).decode()


def collapse_repetition(docs: DataFrame, least_words: int = 6, text_col: str = "text", out_col: str = "repetition") -> DataFrame:
    """Add struct column ``out_col`` (replacing one of that name) to all rows and columns of ``docs``.

    Its field ``runs`` lists the stretches in which the same words come at least four times in a row, with
    ``least_words`` or more in all: ``start`` (number of the first word, from 0), ``length`` and ``period``
    (the smallest), ordered by start, then period.  No run could be longer by a word.  Words are separated by
    space and the characters 0x09-0x0D, and compared exactly.  Field ``collapsed`` has the words that are left if
    only the first period of each run stays, joined by single spaces.  A null text counts as empty: it has no runs, and ``collapsed`` is empty.
    """
    kept = [c for c in docs.columns if c != out_col]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in byte_batches(batch.column(len(kept)), BATCH_BYTES):
                runs, collapsed = zip(*runs_of_texts(texts, least_words), strict=True)
                fields = ["start", "length", "period"]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *(len(r.start) for r in runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(np.concatenate([getattr(r, f) for r in runs]), pa.int64()) for f in fields], fields))
                found = pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.string())], ["runs", "collapsed"])
                others = batch.slice(at, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*others, found], [*kept, out_col])
                at += len(texts)

    text = F.col(text_col).cast("string").alias(free_name(docs, "text_to_search"))
    rows = docs.select(*(F.col(f"`{c}`") for c in kept), text)
    found_type = T.StructType.fromDDL("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    return rows.mapInArrow(search, T.StructType([*rows.schema.fields[:-1], T.StructField(out_col, found_type)]))
