"""Linking near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two documents are linked when their shingle sets overlap enough.  The join finds every link
that matters for the groups, in these steps:

1. Documents with the same set are merged; one stands for all.
2. Similar documents share one of their first quarter of shingles under any fixed order.  The order
   puts frequent shingles last, so that common passages seldom bring documents together.
   Documents that share such a shingle form a block.
3. A parity sketch of each set gives a lower bound on how much two sets differ.  It rules out
   nearly all pairs of a block that are not similar, and no similar ones.
4. What remains is searched exactly, as a T-occurrence problem (see :class:`InvertedLists`).
   First each document of a block is tried with one leading document; only documents with
   other possible partners there stay in the block.  Links that are found merge
   documents into groups, which leaves pairs between different groups only.  Of these,
   each document is tried with the few whose sketches are closest to its own; after
   merging again, all pairs that are left are tried, those with leading documents too.  So a group of n copies needs
   about n comparisons, not n * n.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.components import connected_components
from shopkeep.llm.pieces import byte_batches
from shopkeep.llm.shingles import shingle_sets
from shopkeep.llm.tables import written, written_compactly
from shopkeep.operators.joins import broadcast_if_small

# Similarity of 75 in 100 or more.
PARTS, WHOLE = 75, 100
# Shingles that this many documents have in their first quarter go last in the order; at most so many do.
FREQUENT, MOST_FREQUENT = 64, 200_000
STAR_ROWS = 1024  # documents of a block that are tried with one leading document
CELL_ROWS = 2048  # documents of a block that are compared in one place
CLOSEST = 4  # documents of other groups that each one is tried with before all the rest
LOWEST = 8  # keys of a document's blocks by which a pair that shares several blocks is told
LEAST_WORDS = 2  # a sketch has 2 ** 2 words of 64 bits at least
BATCH_BYTES = 1 << 20  # of text, handled at a time
SEARCH_ROWS = 256  # documents that one search looks through


def least_overlap(a, b):
    """The smallest number of common shingles that links sets of sizes ``a`` and ``b``."""
    return -(-PARTS * (a + b) // (PARTS + WHOLE))


class InvertedLists:
    """For each shingle, the sorted documents that hold it; answers T-occurrence queries by DivideSkip."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.documents = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingles, self.start = np.unique(shingles[order], return_index=True)
        self.end = np.append(self.start[1:], len(order))

    def similar(self, query: np.ndarray) -> np.ndarray:
        """Documents whose sets are similar to ``query``.

        Documents must appear on enough of the query's lists.  The longest lists are set aside; the short
        ones are merged, and only documents found on enough of them are looked up in
        the long ones by binary search.
        """
        at = np.minimum(np.searchsorted(self.shingles, query), len(self.shingles) - 1)
        at = at[self.shingles[at] == query]
        at = at[np.argsort(self.end[at] - self.start[at], kind="stable")]
        needed = least_overlap(self.sizes, len(query))
        if not len(at):
            return np.zeros(0, dtype=np.int64)
        longest = self.end[at[-1]] - self.start[at[-1]]
        aside = min(int(needed.min() / (0.01 * math.log(longest + 1) + 1)), int(needed.min()) - 1, len(at) - 1)
        short, long = at[: len(at) - aside], at[len(at) - aside :]
        length = self.end[short] - self.start[short]
        offset = np.cumsum(length) - length
        merged = self.documents[np.repeat(self.start[short] - offset, length) + np.arange(int(length.sum()))]
        found = np.bincount(merged, minlength=len(self.sizes))
        candidates = np.flatnonzero((found > 0) & (found >= needed - aside))
        for k in long:
            listed = self.documents[self.start[k] : self.end[k]]
            place = np.minimum(np.searchsorted(listed, candidates), len(listed) - 1)
            found[candidates] += listed[place] == candidates
        return candidates[found[candidates] >= needed[candidates]]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit or more for each shingle: whether an odd number of shingles fall on it."""
    words = 1 << max(LEAST_WORDS, math.ceil(math.log2(max(len(shingles), 1) / 64)))
    places, odd = np.unique(shingles & np.uint64(64 * words - 1), return_counts=True)
    places = places[odd % 2 == 1]
    sketch = np.zeros(words, dtype=np.uint64)
    # The lowest six bits say which bit of a word, so that halves of a sketch can be laid over each other.
    np.bitwise_xor.at(sketch, (places >> np.uint64(6)).astype(np.int64), np.uint64(1) << (places & np.uint64(63)))
    return sketch


def distance(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How far ``others`` (sketches of one length, as rows) are from ``sketch``, as a share of both sizes.

    It is infinite where the sets can't be similar, and never for similar ones.
    """
    words = min(len(sketch), others.shape[1])
    fold = lambda s: np.bitwise_xor.reduce(s.reshape(*s.shape[:-1], -1, words), axis=-2)  # of longer to shorter ones
    differing = np.bitwise_count(fold(others) ^ fold(sketch)).sum(axis=1, dtype=np.int64)
    possible = (differing <= size + sizes - 2 * least_overlap(size, sizes)) & (
        WHOLE * np.minimum(size, sizes) >= PARTS * np.maximum(size, sizes))
    return np.where(possible, differing / (size + sizes), np.inf)


def _first_shingles(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles of which two similar sets share one at least."""
    if len(frequent):
        last = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate([shingles[~last], shingles[last]])
    return shingles[: len(shingles) - -(-PARTS * len(shingles) // WHOLE) + 1]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))


def _frequent(texts: DataFrame, width: int) -> np.ndarray:
    """Shingles that many documents have among their first; a bounded list that only affects speed.

    Each batch reports those that several of its documents share, so counts are a little low.
    """
    none = np.zeros(0, dtype=np.uint64)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, dtype=np.uint64)]
            for part in byte_batches(batch.column(0), BATCH_BYTES):
                found += [_first_shingles(s, none) for s in shingle_sets(part, width) if len(s)]
            key, times = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key[times > 1].view(np.int64)), pa.array(times[times > 1], pa.int64())], ["key", "times"])

    counts = texts.select("text").mapInArrow(keys, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
    top = counts.where(F.col("times") >= FREQUENT).orderBy(F.desc("times"), "key").limit(MOST_FREQUENT).toPandas()
    return np.sort(top["key"].to_numpy(dtype=np.int64).view(np.uint64))


def _profiles(texts: DataFrame, width: int, frequent: np.ndarray) -> DataFrame:
    """Of each document: size and digest of its set, its first shingles and its sketch."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _slices(batches, BATCH_BYTES):
            sets = shingle_sets(part, width)
            yield pa.RecordBatch.from_arrays([
                ids, pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([_first_shingles(s, frequent).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                pa.array([parity_sketch(s).tobytes() for s in sets], pa.binary()),
            ], ["id", "size", "digest", "keys", "sketch"])

    return texts.mapInArrow(profile, "id long, size long, digest binary, keys array<long>, sketch binary")


def _slices(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Rows of (id, text) in slices of about ``most_bytes``."""
    for batch in batches:
        at = 0
        for part in byte_batches(batch.column(1), most_bytes):
            yield batch.column(0).slice(at, len(part)), part
            at += len(part)


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows that agree in ``keys``, from batches sorted by them."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([*rest, batch]).combine_chunks()
        changed = np.zeros(rows.num_rows - 1, dtype=bool)
        for key in keys:
            values = rows[key].to_numpy()
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield rows.slice(a, b - a)
        rest = rows.slice(cuts[-1]).to_batches()
    if rest:
        yield pa.Table.from_batches(rest)


def _of_runs(rows: DataFrame, keys: list[str], order: list[str], find: Callable[[pa.Table], list[tuple]], columns: tuple[str, ...] = ("a", "b")) -> DataFrame:
    """What ``find`` returns for the rows of each key, which lie sorted in one partition; each result once."""
    def batch(found: list[tuple]) -> pa.RecordBatch:
        values = zip(*found, strict=True) if found else [()] * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], list(columns))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for run in _runs(batches, keys):
            out += find(run)
            if len(out) > 50_000:
                yield batch(out)
                out = []
        yield batch(out)

    schema = ", ".join(f"{c} long" for c in columns)
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(apply, schema).distinct()


class Members:
    """The documents of a run with their sketches, as one matrix for each length of sketch."""

    def __init__(self, run: pa.Table):
        self.ids, self.sizes = run["id"].to_numpy(), run["size"].to_numpy()
        sketches = run["sketch"].to_pylist()
        self.words = np.array([len(s) // 8 for s in sketches])
        self.row = np.zeros(len(sketches), dtype=np.int64)
        self.sketches: dict[int, np.ndarray] = {}
        for words in np.unique(self.words).tolist():
            at = np.flatnonzero(self.words == words)
            self.row[at] = np.arange(len(at))
            self.sketches[words] = np.frombuffer(b"".join(sketches[i] for i in at), dtype=np.uint64).reshape(-1, words)

    def distances(self, one: int, others: np.ndarray) -> np.ndarray:
        """The :func:`distance` of each of ``others`` from ``one``."""
        sketch, size = self.sketches[int(self.words[one])][self.row[one]], int(self.sizes[one])
        sizes, found = self.sizes[others], np.full(len(others), np.inf)
        fits = WHOLE * np.minimum(size, sizes) >= PARTS * np.maximum(size, sizes)
        for words, sketches in self.sketches.items():
            at = np.flatnonzero(fits & (self.words[others] == words))
            if len(at):
                found[at] = distance(sketch, size, sketches[self.row[others[at]]], sizes[at])
        return found


def _star(run: pa.Table) -> list[tuple[int, int | None, int | None]]:
    """Pair each document with the first leading document that it may be similar to; others lead themselves.

    Returns these pairs as (a, b, null), and (a, null, key) for each document ``a`` that may be similar to more.
    """
    members, key = Members(run), run["key"][0].as_py()
    count = len(members.ids)
    led = np.zeros(count, dtype=bool)
    more = np.full(count, run["rows"][0].as_py() > STAR_ROWS)  # such a block has other parts
    pairs = []
    for one in range(count - 1):
        others = np.arange(one + 1, count)
        fits = others[np.isfinite(members.distances(one, others))]
        follow = fits[:0] if led[one] else fits[~led[fits]]
        if len(follow) < len(fits):
            more[one] = True
            more[fits[led[fits] | led[one]]] = True
        led[follow] = True
        pairs += [(int(members.ids[one]), int(i), None) for i in members.ids[follow]]
    return pairs + [(int(i), None, key) for i in members.ids[more]]


def _between_groups(run: pa.Table, closest: int | None) -> list[tuple[int, int]]:
    """Pairs of documents of different groups that may be similar: all, or the ``closest`` of each document.

    If all are wanted, a pair is left to an earlier block that both documents are known to be in.
    """
    groups, parts = run["group"].to_numpy(), run["part"].to_numpy()
    across = run["cell_a"][0].as_py() != run["cell_b"][0].as_py()
    names, counts = np.unique(groups, return_counts=True)
    if len(names) == 1:
        return []
    members, pairs = Members(run), []
    key = run["key"][0].as_py()
    earlier = [{k for k in keys if k < key} for keys in run["lowest"].to_pylist()]
    todo = np.ones(len(groups), dtype=bool)
    # The largest group needs no turn of its own: all others are compared with it.
    for one in np.flatnonzero(groups != names[counts.argmax()]):
        todo[one] = False
        others = np.flatnonzero((groups != groups[one]) & (todo | (groups == names[counts.argmax()])) & ((parts != parts[one]) | (not across)))
        if len(others):
            far = members.distances(one, others)
            near = np.argsort(far, kind="stable")[:closest]
            found = others[near[np.isfinite(far[near])]].tolist()
            if closest is None:
                found = [i for i in found if earlier[one].isdisjoint(earlier[i])]
            pairs += [(int(members.ids[one]), int(members.ids[i])) for i in found]
    return pairs


def _verified(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The pairs (a, b) whose documents are similar, by exact search for each ``a`` among its ``b``."""
    pairs = written_compactly(pairs.where("a <> b"))  # repeated rows share an id
    parts = F.ceil(F.count("*") / SEARCH_ROWS).alias("parts")
    searches = pairs.join(pairs.groupBy("a").agg(parts), "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    wanted = written_compactly(
        searches.select(F.col("a").alias("id"), F.struct("a", "part").alias("search")).distinct()
        .unionByName(searches.select(F.col("b").alias("id"), F.struct("a", "part").alias("search"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, part in _slices(batches, BATCH_BYTES):
            found = [s.tobytes() for s in shingle_sets(part, width)]
            yield pa.RecordBatch.from_arrays([*keys.flatten(), pa.array(found, pa.binary())], ["a", "part", "id", "set"])

    def search(run: pa.Table) -> list[tuple[int, int]]:
        one, ids = run["a"][0].as_py(), run["id"].to_numpy()
        found = [np.frombuffer(s, dtype=np.uint64) for s in run["set"].to_pylist()]
        query = int(np.flatnonzero(ids == one)[0])
        others = np.flatnonzero(ids != one)
        similar = InvertedLists([found[i] for i in others]).similar(found[query])
        return [(one, int(ids[others[i]])) for i in similar]

    rows = texts.join(broadcast_if_small(wanted), "id").select(F.struct("search.a", "search.part", "id").alias("keys"), "text")
    return _of_runs(rows.mapInArrow(sets, "a long, part long, id long, set binary"), ["a", "part"], ["id"], search)


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose documents are in different groups."""
    groups = broadcast_if_small(groups)
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    return pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of 0.75 or more of their word shingles.

    Returns one row for each row of ``docs``: ``id_col``, ``n_shingles`` and ``component_id``, the
    smallest id that can be reached over links.  A text with fewer than ``width`` words has all
    of them as its one shingle.  A null text, or one without words, has none and is linked
    with nothing.  Rows with the same id count as copies of one document only if their sets agree.
    """
    texts = _texts(docs, id_col, text_col)
    profiles = written(_profiles(texts, width, _frequent(texts, width)))
    full = profiles.where("size > 0")
    first = written(full.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("copies")))
    copies = full.select("id", "digest").join(first.where("copies > 1"), "digest").where("id > first_id").select("id")
    unique = full.join(broadcast_if_small(written(copies)), "id", "left_anti")

    # Blocks: documents that share one of their first shingles.  Equal blocks are kept once.
    keyed = unique.select("id", F.explode("keys").alias("key"))
    members = F.struct(F.count("*").alias("rows"), F.min("id").alias("least"), F.bit_xor(F.xxhash64("id")).alias("all"))
    blocks = written(keyed.groupBy("key").agg(members.alias("members")).where("members.rows > 1").groupBy("members").agg(F.min("key").alias("key")))
    rows = keyed.join(broadcast_if_small(blocks.select("key", "members.rows")), "key")
    sketches = full.select("id", "size", "sketch")

    deal = lambda most: F.pmod(F.xxhash64("id", "key"), F.ceil(F.col("rows") / most))
    found = written_compactly(_of_runs(rows.join(sketches, "id").withColumn("part", deal(STAR_ROWS)), ["key", "part"], ["size", "id"], _star, ("a", "b", "key")))
    # A document may have met a leading document in each of its blocks.  Two mostly merge a group; the others wait
    # until all else is merged, and are then tried if they are still in another group.
    leaders = found.where("b is not null").groupBy("b").agg(F.sort_array(F.collect_set("a")).alias("a"))
    stars = leaders.select(F.explode(F.array_distinct(F.array(F.element_at("a", 1), F.element_at("a", -1)))).alias("a"), "b")
    waiting = leaders.where(F.size("a") > 2).select(F.explode(F.slice("a", F.lit(2), F.size("a") - 2)).alias("a"), "b")
    groups = connected_components(_verified(stars, texts, width))

    left = found.where("b is null").select(F.col("a").alias("id"), "key")
    cells = F.explode(F.transform(F.sequence(F.lit(0), F.ceil(F.col("rows") / CELL_ROWS) - 1), _cell(F.col("part"))))
    for closest in (CLOSEST, None):
        grouped = left.join(groups.withColumnRenamed("component", "group"), "id", "left").withColumn("group", F.coalesce("group", "id"))
        open_blocks = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("rows")).where("low < high")
        of_document = grouped.join(open_blocks.select("key", "rows"), "key").groupBy("id").agg(
            F.min("group").alias("group"), F.sort_array(F.collect_list(F.struct("key", "rows"))).alias("blocks"))
        placed = of_document.join(sketches, "id").select(
            "id", "size", "group", "sketch", F.slice("blocks.key", 1, LOWEST).alias("lowest"), F.inline("blocks"))
        rest = placed.withColumn("part", deal(CELL_ROWS)).withColumn("cell", cells).select(
            "key", F.col("cell.a").alias("cell_a"), F.col("cell.b").alias("cell_b"), "part", "id", "size", "group", "sketch", "lowest")
        bridges = _of_runs(rest, ["key", "cell_a", "cell_b"], ["id"], partial(_between_groups, closest=closest))
        if closest is None:
            bridges = bridges.unionByName(_still_apart(waiting, groups)).distinct()
        more = written_compactly(_verified(bridges, texts, width))
        if not more.isEmpty():
            groups = connected_components(more.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    stands = first.join(
        groups.withColumnRenamed("id", "first_id"), "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    return profiles.join(stands, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def _cell(part: Column) -> Callable[[Column], Column]:
    """Where the rows of one part meet those of another."""
    return lambda other: F.struct(F.least(part, other.cast("long")).alias("a"), F.greatest(part, other.cast("long")).alias("b"))
