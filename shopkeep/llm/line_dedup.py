"""Removing runs of lines that repeat across or within documents.

Winnowing over line hashes: of every window of whole lines that holds at least ``min_words``
words, the line with the smallest hash is selected as its fingerprint.  Neighbouring windows mostly select the
same line, so few are left.  Two equal windows select the same line, so any two occurrences of a run of
that many words are sure to share one.  Selected positions are joined on their hash.  Around those with a
partner, matches are extended both ways: whole windows that reach back and on from each line are
compared with the earliest equal ones, and those that match are put together to runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopkeep.llm.mixing import WORD
from shopkeep.llm.tables import written
from shopkeep.operators.joins import broadcast_if_small


def _count_words(line: Column) -> Column:
    """Number of words of a line.  Single spaces, which separate nearly all words, are counted without a pattern."""
    other = [F.contains(line, F.lit(gap)) for gap in ("  ", "\t", "\x0b", "\f", "\r")]
    plain = ~reduce(Column.__or__, other, line.startswith(" ") | line.endswith(" ") | (line == ""))
    spaces = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.when(plain, spaces + 1).otherwise(F.regexp_count(line, F.lit(WORD))).cast("long")


def repeated_runs(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of lines to delete from each document: ``id``, ``first`` and ``last`` (line numbers from 0).

    A line goes if it belongs to a run of whole lines with ``min_words`` words or more that also
    occurs earlier: in a document with a smaller id, or further up in the same one.  Runs of a document don't
    overlap.  Documents that lose nothing are left out.
    """
    lines = (
        docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(F.col(text_col).cast("string"), "\n", -1)).alias("at", "line"))
        .select("id", "at", _count_words(F.col("line")).alias("words"), F.xxhash64("line").alias("hash"))
        .where("words > 0")  # blank lines neither make nor break a run
    )
    by_place = Window.partitionBy("id").orderBy("at")
    lines = lines.withColumn("end", F.sum("words").over(by_place)).withColumn("start", F.col("end") - F.col("words"))
    # A window holds the lines that begin (or end) within min_words words of its own line.
    onward = Window.partitionBy("id").orderBy("start").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("id").orderBy("end").rangeBetween(1 - min_words, 0)

    def window(over: WindowSpec, first: Column, last: Column, length: Column) -> Column:
        selected = F.min(F.struct("hash", "at")).over(over)
        return F.when(length >= min_words, F.struct(
            selected["hash"].alias("print"), selected["at"].alias("selected"),
            F.xxhash64(F.collect_list("hash").over(over)).alias("content"), first.alias("first"), last.alias("last")))

    windows = written(
        lines.select(
            "id",
            window(onward, F.col("at"), F.max("at").over(onward), F.max("end").over(onward) - F.col("start")).alias("onward"),
            window(back, F.min("at").over(back), F.col("at"), F.col("end") - F.min("start").over(back)).alias("back"))
        .select("id", F.explode(F.array_compact(F.array("onward", "back"))).alias("w")).select("id", "w.*"))

    position = F.xxhash64("id", "selected")
    shared = windows.groupBy("print").agg(F.min(position).alias("low"), F.max(position).alias("high")).where("low < high")
    near = windows.join(broadcast_if_small(shared.select("print")), "print", "left_semi")
    place = F.struct("id", "first")
    earliest = near.groupBy("print", "content").agg(F.min(place).alias("low"), F.max(place).alias("high")).where("low < high")
    later = near.join(earliest, ["print", "content"]).where(place > F.col("low")).select("id", "first", "last")
    return _merged(later)


def _merged(runs: DataFrame) -> DataFrame:
    """Overlapping runs of each ``id`` put together."""
    in_order = Window.partitionBy("id").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("first") <= reached, 0).otherwise(1)
    numbered = runs.select("*", apart.alias("apart")).withColumn(
        "run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def remove_repeated_lines(
    docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text_col: str = "text", out_col: str = "lines"
) -> DataFrame:
    """``docs`` with later repeats of long runs of lines deleted from their texts.

    All columns stay; struct column ``out_col`` is added, or replaces one of that name, with ``total``, ``removed`` (numbers of
    lines) and ``removed_words``.  The first occurrence of a run stays.  Blank lines inside a deleted run go with
    it.  A null text stays null, and a text that is deleted whole becomes empty.  Ids are
    expected to be unique; rows that share one are treated as one document and may lose
    lines that they repeat from each other.
    """
    runs = repeated_runs(docs, min_words, id_col, text_col).groupBy(F.col("id").alias("repeats_id")).agg(
        F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    lines = F.split(F.col(text_col).cast("string"), "\n", -1)
    joined = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), lines.alias("split")).join(
        runs, F.col("id") == F.col("repeats_id"), "left")
    # Lines are taken run by run, so the time grows with the text, not with its square.
    begins = lambda i: F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))
    before = F.transform("runs", lambda run, i: F.slice("split", begins(i) + 1, run["first"] - begins(i)))
    after = F.slice("split", F.element_at("runs", -1)["last"] + 2, F.size("split"))
    kept = F.concat(F.flatten(before), after)
    dropped = F.flatten(F.transform("runs", lambda run: F.slice("split", run["first"] + 1, run["last"] - run["first"] + 1)))
    text = F.when(F.col("runs").isNull(), F.col(f"doc.{text_col}")).otherwise(F.array_join(kept, "\n"))
    facts = F.struct(
        F.coalesce(F.size("split"), F.lit(0)).alias("total"),
        F.when(F.col("runs").isNull(), 0).otherwise(F.size(dropped)).alias("removed"),
        F.when(F.col("runs").isNull(), 0).otherwise(
            F.coalesce(F.regexp_count(F.array_join(dropped, "\n"), F.lit(WORD)), F.lit(0))).alias("removed_words"))
    cleaned = joined.select("doc", text.alias("cleaned"), facts.alias("facts"))
    columns = [F.col("cleaned" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns if c != out_col]
    return cleaned.select(*columns, F.col("facts").alias(out_col))
