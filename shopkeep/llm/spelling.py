"""Grouping spelling variants of words by the letters that they hold.

One inserted, deleted or replaced letter changes a word's letter counts little: the squared
distance between the counts of both words is at most two.  So words are put in blocks, and the distances between
all words of two blocks come from one matrix product (the Gram matrix of their counts).  Close pairs are
then compared letter by letter.

Only blocks whose words can be close meet.  Words of one block agree in length and in how many letters they
have of each of five sets of letters; the other block's words are one letter longer, or have one letter
of one set more and one of another set less.  Large blocks are dealt into tiles, so that each
product has a bounded size however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.letters import lower_ascii
from shopkeep.llm.tables import written, written_compactly

# Letters are counted by code point modulo COUNTERS, which tells all Latin letters up to U+00FF apart.
COUNTERS, SETS = 160, 5
TILE_WORDS = 2048
WORDS_AT_ONCE = 50_000
COMPARED_AT_ONCE = 1 << 22  # letters
LETTERS = r"[A-Za-zÀ-ÿ]+"


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3, text_col: str = "text") -> DataFrame:
    """The words of all whole texts (``word``) with how often they occur (``n``).

    Words are runs of Latin letters, with A-Z lower-cased.  Shorter and rarer ones are left out.
    """
    text = lower_ascii(F.col(text_col).cast("string"))
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word, one row for each word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    row = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(row * COUNTERS + codes % COUNTERS, minlength=len(words) * COUNTERS).reshape(-1, COUNTERS)


def one_edit_apart(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter or, if the second is longer, one inserted letter."""
    length = first.shape[1]
    if second.shape[1] == length:
        return (first != second).sum(axis=1) == 1
    before = np.cumprod(first == second[:, :length], axis=1, dtype=bool).sum(axis=1)
    after = np.cumprod((first == second[:, 1:])[:, ::-1], axis=1, dtype=bool).sum(axis=1)
    return before + after >= length


def near_words(first: list[str], second: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of two tiles that are one edit apart, in pairs; without ``second``, those within ``first``.

    All words of a tile have one length; those of ``second`` may be one letter longer.
    """
    tiles = [first] if second is None else [first, second]
    counts = [letter_counts(t).astype(np.float32) for t in tiles]
    letters = [np.frombuffer("".join(t).encode("utf-32-le"), dtype=np.uint32).reshape(len(t), -1) for t in tiles]
    squares = [(c * c).sum(axis=1) for c in counts]
    # With the squares as two more columns, the product is the squared distance itself.
    left = np.column_stack([-2 * counts[0], squares[0], np.ones(len(first))]).astype(np.float32)
    right = np.column_stack([counts[-1], np.ones(len(tiles[-1])), squares[-1]]).astype(np.float32)
    a, b = np.divmod(np.flatnonzero(left @ right.T < 2.5), len(tiles[-1]))
    if second is None:
        a, b = a[a < b], b[a < b]
    step = max(1, COMPARED_AT_ONCE // letters[0].shape[1])
    keep = [one_edit_apart(letters[0][a[i : i + step]], letters[-1][b[i : i + step]]) for i in range(0, len(a), step)]
    keep = np.concatenate([np.zeros(0, dtype=bool), *keep])
    return a[keep], b[keep]


def _with_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each word its number of letters of each set."""
    for batch in batches:
        for at in range(0, len(batch), WORDS_AT_ONCE):
            part = batch.slice(at, WORDS_AT_ONCE)
            counts = letter_counts(part.column(0).to_pylist()).reshape(len(part), -1, SETS).sum(axis=1)
            block = pa.FixedSizeListArray.from_arrays(pa.array(counts.ravel().astype(np.int32)), SETS).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, block], ["word", "n", "block"])


def _later_blocks(block: Column) -> Column:
    """The blocks whose words may be close to those of ``block``; of two of one length, only one lists the other."""
    def moved(up: int | None, down: int | None) -> Column:
        return F.array(*(block[i] + F.lit((i == up) - (i == down)) for i in range(SETS)))

    return F.array(*(moved(up, None) for up in range(SETS)), *(moved(up, down) for up in range(SETS) for down in range(up + 1, SETS)))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["a", "n_a", "b", "n_b"]
    for batch in batches:
        for i in range(len(batch)):
            first, second = (batch.column(k)[i].values for k in (0, 1))
            own = second is None
            a, b = near_words(first.field("word").to_pylist(), None if own else second.field("word").to_pylist())
            if len(a):
                taken = [first.take(pa.array(a)), (first if own else second).take(pa.array(b))]
                yield pa.RecordBatch.from_arrays([column for t in taken for column in t.flatten()], names)


def near_pairs(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """All pairs of words one edit apart, once each: ``a`` and ``b`` with their counts ``n_a`` and ``n_b``.

    ``words`` has distinct non-empty words (``word``) and their counts (``n``).
    """
    blocked = written(words.select("word", F.col("n").cast("long")).mapInArrow(_with_blocks, "word string, n long, block array<int>"))
    sizes = blocked.groupBy("block").agg(F.ceil(F.count("*") / tile_words).alias("tiles"))
    tiles = written(
        blocked.join(sizes, "block").withColumn("tile", F.pmod(F.xxhash64("word"), F.col("tiles")))
        .groupBy("block", "tile").agg(F.collect_list(F.struct("word", "n")).alias("words")))
    # Each tile meets itself, the later tiles of its block and all tiles of the blocks close by.
    meets = tiles.select(
        F.col("words").alias("first"), "tile", F.explode(F.concat(F.array("block"), _later_blocks(F.col("block")))).alias("other"), (F.col("other") == F.col("block")).alias("own"))
    others = tiles.select(F.col("block").alias("other"), F.col("tile").alias("other_tile"), F.col("words").alias("second"))
    met = meets.join(others, "other").where("not own or tile < other_tile").select("first", "second")
    alone = tiles.select(F.col("words").alias("first"), F.lit(None).cast(tiles.schema["words"].dataType).alias("second"))
    return met.unionByName(alone).mapInArrow(_pairs, "a string, n_a long, b string, n_b long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that is reached from each ``word`` over its ``form``, as ``word`` and ``root``.

    In each round, every word skips to where its present last word leads, so the steps covered double.
    """
    roots = written_compactly(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written_compactly(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, times: float = 2, tile_words: int = TILE_WORDS) -> DataFrame:
    """Link each word to the more usual word that it is probably a variant of.

    ``words`` has distinct words (``word``) and their counts (``n``), as from :func:`count_words`; rows with a null or
    empty word are left out.  Words are near if they differ by one inserted, deleted or replaced letter.

    Returns for each word: ``form`` (its commonest near word, the first in code-point order among equals, if that one
    occurs at least ``times`` as often; else null), ``root`` (the word reached by following forms to the last; the word
    itself without one), ``n``, ``n_near`` (number of near words) and ``form_n`` (how often the form occurs).
    """
    if times <= 1:
        raise ValueError("a form must be more frequent than its variants")
    words = words.where("length(word) > 0").select("word", F.col("n").cast("long"))
    pairs = written(near_pairs(words, tile_words))
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("order"), F.col("b").alias("word")).alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("order"), F.col("a").alias("word")).alias("near")))
    nearest = both.groupBy("word").agg(F.min("near").alias("near"), F.count("*").alias("n_near"))
    found = words.join(nearest, "word", "left").withColumn("usual", -F.col("near.order") >= F.col("n") * times)
    found = written(found.select(
        "word", "n", F.when(F.col("usual"), F.col("near.word")).alias("form"), F.when(F.col("usual"), -F.col("near.order")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
