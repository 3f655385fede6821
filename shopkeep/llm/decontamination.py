"""Finding passages of test items in training documents.

Winnowing: of all runs of a few words, the one with the smallest hash in each window of words is its fingerprint.
Two equal windows have equal fingerprints, so every passage of a test item that is as long as a window shares
one with the item.  Neighbouring windows mostly have the same fingerprint, so there are few of them.
They are joined with those of the items.  Only where one matches, the match is extended to the
windows around it, which are compared with those of the items word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.letters import lower_ascii
from shopkeep.llm.tables import free_name, written, written_compactly
from shopkeep.operators.joins import broadcast_if_small

HASHED_WORDS = 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z in small letters: runs of 0-9, a-z and all characters beyond ASCII.  Null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), BETWEEN_WORDS), "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def window_fingerprints(words: Column, size: int) -> Column:
    """The fingerprint of each window of ``size`` words, by its first word: the smallest hash of the runs of words in it."""
    hashed = min(HASHED_WORDS, size)
    runs = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, hashed))))
    least = lambda r: F.transform(r, lambda x, i: F.least(x, *(F.get(r, i + k) for k in range(1, size - hashed + 1)))) if size > hashed else r
    count = lambda w: F.greatest(F.size(w) - (size - 1), F.lit(0))
    return _with(F.transform(words, lambda word: F.xxhash64(word)), lambda w: F.slice(_with(runs(w), least), F.lit(1), count(w)))


def _windows(words: Column, size: int, wanted: Column | None = None) -> Column:
    """All windows of ``size`` words, or those with a fingerprint in ``wanted``: number of the first word, fingerprint and text."""
    def listed(w: Column) -> Column:
        window = lambda print_, i: F.struct(i.alias("at"), print_.alias("print"))
        windows = F.transform(window_fingerprints(w, size), window)
        if wanted is not None:
            windows = F.filter(windows, lambda x: F.array_contains(wanted, x["print"]))
        return F.transform(windows, lambda x: F.struct(x["at"].alias("at"), x["print"].alias("print"), F.array_join(F.slice(w, x["at"] + 1, F.lit(size)), " ").alias("window")))

    return _with(words, listed)


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, out_col: str = "contamination",
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Add struct column ``out_col`` (replacing one of that name) to all rows and columns of ``docs``.

    Its fields are ``n_words`` (words of the text), ``hits`` (sorted numbers of the words, from 0, that lie in any passage of
    ``window`` words that an item also has) and ``items`` (ids of all items with such passages, sorted as strings).  An item with fewer
    words counts if the document has all of them in a row; one without words never does.  Null texts
    have no words.  Rows that share an id are judged each by its own text; items that share one count as one.
    """
    row = F.struct(F.col(f"`{id_col}`").alias("id"), F.xxhash64(f"`{text_col}`").alias("digest"))
    rows = docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text"))
    item_words = items.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words"))
    item_words = written(item_words.withColumn("size", F.least(F.size("words"), F.lit(window))).where("size > 0"))
    sizes = [r["size"] for r in item_words.select("size").distinct().collect()]  # at most as many as ``window``

    found = None
    for size in sizes or [window]:
        own = item_words.where(F.col("size") == size).select("item", F.inline(_windows(F.col("words"), size)))
        # An equal set of items is stored once, since many windows and documents may have it in common.
        own = written_compactly(own.groupBy("window", "print").agg(F.array_sort(F.collect_set("item")).alias("items")))
        prints = rows.select("row", F.explode(F.array_distinct(window_fingerprints(words_of(F.col("text")), size))).alias("print"))
        shared = prints.join(broadcast_if_small(own.select("print").distinct()), "print")
        matched = written_compactly(shared.groupBy("row").agg(F.collect_set("print").alias("prints")))
        near = rows.join(broadcast_if_small(matched), "row")
        around = near.select("row", F.inline(_windows(words_of(F.col("text")), size, F.col("prints")))).drop("print")
        named = own.select("window", F.xxhash64("items").alias("set"), "items")
        hits = around.join(broadcast_if_small(named.drop("items")), "window").select("row", "at", F.lit(size).alias("size"), "set")
        sets = named.select("set", "items")
        found = (hits, sets) if found is None else (found[0].unionByName(hits), found[1].unionByName(sets))
    hits, sets = found

    words = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("size") - 1)))))
    judged = written_compactly(hits.groupBy("row").agg(words.alias("hits"), F.array_sort(F.collect_set("set")).alias("sets")))
    # Documents with the same passages have the same items, which are put together once.
    together = judged.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(sets.dropDuplicates(["set"]), "set")
    together = together.select("sets", F.explode("items").alias("item")).groupBy("sets").agg(F.array_sort(F.collect_set("item")).alias("items"))
    judged = judged.join(broadcast_if_small(written_compactly(together)), "sets").select(
        F.col("row").alias("judged"), F.struct("hits", "items").alias("found"))

    place, judged_row, facts = (free_name(docs, name) for name in ("row", "judged", "found"))
    judged = judged.toDF(judged_row, facts)
    none = F.array().cast("array<int>"), F.array().cast("array<string>")
    contamination = F.struct(
        F.size(words_of(F.col(f"`{text_col}`"))).alias("n_words"),
        *(F.coalesce(F.col(facts)[name], empty).alias(name) for name, empty in zip(("hits", "items"), none, strict=True)))
    joined = docs.withColumn(place, row).join(broadcast_if_small(judged), F.col(place) == F.col(judged_row), "left")
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns if c != out_col), contamination.alias(out_col))
