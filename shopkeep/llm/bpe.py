"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of a word has a useful property: every prefix of it that ends at a token
is encoded by the same tokens.  So each prefix of a word has exactly one possible last token:
the longest vocabulary entry that ends there and may follow the last token of what
precedes it.  An automaton over the vocabulary yields the entries that end at each byte;
a test on pairs of tokens tells whether merging would have kept them apart.  Following the
last tokens back from the end of the word gives its ids, without running any merges.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.pieces import PieceCache, byte_batches, kept_in_worker, split_pieces
from shopkeep.llm.tables import ship_file

# The pattern that byte-level tokenizers split texts with.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BATCH_BYTES = 2 << 20
PAIRS_KEPT = 500_000
WORDS_KEPT = 200_000
_NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, as character to byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Bpe:
    """A byte-level BPE vocabulary: encodes words and whole texts, and decodes ids."""

    def __init__(self, spec: dict):
        to_byte = byte_characters()
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of: dict[int, bytes] = {i: content.encode() for content, i in self.special.items()}
        id_of = {}
        for token, i in model["vocab"].items():
            if token not in self.special:
                self.bytes_of[i] = bytes(to_byte[c] for c in token)
                id_of[token] = i
        # For each merged token: its rank, and the tokens it was merged from.
        self.rank_of_pair: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = id_of[left], id_of[right], id_of[left + right]
            self.rank_of_pair[a, b] = rank
            self.parts.setdefault(whole, (rank, a, b))
        self.automaton = ahocorasick.Automaton()
        for i in id_of.values():
            if len(self.bytes_of[i]) == 1 or i in self.parts:
                self.automaton.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self.automaton.make_automaton()
        self.split_special = (
            regex.compile("(" + "|".join(regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
            if self.special else None
        )
        # What was found before, within bounds.
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}
        size = max(self.bytes_of) + 1
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)], dtype=np.int64)
        self.token_start, self.token_length = np.cumsum(lengths) - lengths, lengths
        self.all_bytes = np.frombuffer(b"".join(self.bytes_of.get(i, b"") for i in range(size)), dtype=np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one edge of ``token`` while it was merged, each with the rank that ended it."""
        out, until = [(token, _NEVER)], _NEVER
        while token in self.parts:
            until, token = self.parts[token][0], self.parts[token][side]
            out.append((token, until))
        return out

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging keeps two tokens as they are when they stand side by side.

        They would not stay if a pair across their border had been merged before one of its
        members was merged inside its own token.  Of equal merges, the left one comes first.
        """
        known = self.apart.get((left, right))
        if known is None:
            known = not any(
                (rank := self.rank_of_pair.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 2)
                for b, b_until in self._edge(right, 1)
            )
            if len(self.apart) >= PAIRS_KEPT:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, whose characters stand for bytes (Latin-1)."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, token in self.automaton.iter(word):
            # Entries that end at a byte come longest first; the first that fits is the only one.
            if last[end + 1] is None:
                before = end + 1 - token[1]
                if before == 0 or (last[before] and self.stay_apart(last[before][0], token[0])):
                    last[end + 1] = token
        ids, at = [], len(word)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; strings of special tokens in it become those tokens."""
        ids: list[int] = []
        words = self.words
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word in WORDS.findall(part):
                    found = words.get(word)
                    if found is None:
                        found = self.encode_word(word.encode().decode("latin-1"))
                        if len(words) >= WORDS_KEPT:
                            words.clear()
                        words[word] = found
                    ids += found
        return ids

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece, as 32-bit integers."""
        return [array("I", self.encode(piece)).tobytes() for piece in pieces]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that form no character become U+FFFD."""
        return gather(self.all_bytes, self.token_start[ids], self.token_length[ids]).tobytes().decode("utf-8", "replace")


def gather(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + length]``, one after the other."""
    offset = np.cumsum(length) - length
    return values[np.repeat(start - offset, length) + np.arange(int(length.sum()))]


@kept_in_worker
def _loaded(file_name: str) -> tuple[Bpe, PieceCache]:
    """The vocabulary and its cache; made once in each Python worker."""
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        bpe = Bpe(json.load(file))
    return bpe, PieceCache(bpe.encode_pieces)


def encode_batch(texts: pa.Array, cache: PieceCache) -> Iterator[np.ndarray]:
    """The ids of each text, as unsigned 32-bit integers."""
    for part in byte_batches(texts, BATCH_BYTES):
        pieces, first = split_pieces(part)
        distinct = pieces.dictionary_encode()
        found = cache(distinct.dictionary.to_pylist())
        length = np.array([len(x) // 4 for x in found], dtype=np.int64)
        start = np.cumsum(length) - length
        ids = np.frombuffer(b"".join(found), dtype=np.uint32)
        which = distinct.indices.to_numpy()
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield gather(ids, start[which[a:b]], length[which[a:b]])


def encode_and_decode(
    docs: DataFrame, tokenizer_file: str, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text of ``docs`` with a byte-level BPE file, and decode the ids again.

    Returns one row for each row of ``docs``, repeated ids included: ``id_col``,
    ``n_tokens``, ``ids_sha256`` (over the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (over the decoded text in UTF-8), both lowercase hex.  With
    ``with_ids``, also ``ids`` (array of integers) and ``decoded``.  No begin, end or
    padding tokens are added and nothing is truncated.  A null text counts as empty.
    """
    name = ship_file(docs.sparkSession, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, cache = _loaded(name)
        for batch in batches:
            at = 0
            # Results leave in slices too, so that a batch of long texts stays small.
            for part in byte_batches(batch.column(1), BATCH_BYTES):
                counts, id_hashes, text_hashes, all_ids, decoded = [], [], [], [], []
                for ids in encode_batch(part, cache):
                    text = bpe.decode(ids)
                    counts.append(len(ids))
                    id_hashes.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    text_hashes.append(hashlib.sha256(text.encode()).hexdigest())
                    if with_ids:
                        all_ids.append(ids.astype(np.int32))
                        decoded.append(text)
                out = [batch.column(0).slice(at, len(part)), pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()),
                       pa.array(text_hashes, pa.string())]
                if with_ids:
                    out += [pa.array(all_ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                yield pa.RecordBatch.from_arrays(out, ["id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: len(out)])
                at += len(part)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    more = ", ids array<int>, decoded string" if with_ids else ""
    return rows.mapInArrow(
        encode, f"id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string{more}"
    ).withColumnRenamed("id", id_col)
