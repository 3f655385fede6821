"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  A document's expected copies are its source's
target over its source's size.  The whole part of that is certain; the rest is the chance of
one more copy.  To spend exactly what remains of the target, documents are ranked by their
random odds divided by their inclusion odds, and taken in that order, without those that are
longer than what is left, until no document fits any more.  Ranks come from a hash of the id, so reruns agree however the data are
partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.llm.tables import written
from shopkeep.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Slices of the rank scale whose sizes are summed to find where a source's sample ends.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_copies: int) -> DataFrame:
    """Share the words of all sources by weight; ``sources`` has source and source_size.

    Sources in code-point order, null last, take the weights in turn.  No target exceeds
    ``most_copies`` times its source's size; what that leaves is shared again by weight.
    The sources that reach their limit are those with the least limit per unit of weight, so one
    pass in that order finds them.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    shared = (
        sources.withColumn("weight", weight)
        .withColumn("most", most_copies * F.col("source_size").cast("double"))
        .withColumn("left", F.sum("source_size").over(everything)
                    - F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("full", F.col("most") * F.col("weight_left") <= F.col("left") * F.col("weight"))
    )
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    return shared.withColumn(
        "target", F.when(F.col("full"), F.col("most")).otherwise(rest * F.col("weight") / open_weight)
    ).select("source", "source_size", "target")


def _odds_rank(expected: Column, doc_id: Column, seed: int) -> Column:
    """The document's Pareto rank, mapped to 0-1; null without a chance of one more copy."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    chance = expected - F.floor(expected)
    ratio = (random / (1 - random)) / (chance / (1 - chance))
    return F.when(chance > 0, ratio / (1 + ratio))


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_copies: int = 3, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    out_col: str = "mix",
) -> DataFrame:
    """Say how many copies of each document the mix takes.

    Returns ``docs`` with struct column ``out_col``, which replaces one of that name: ``size`` (words), ``source_size``, ``target``
    (both of its source), ``copies`` (0 to ``most_copies``) and ``taken`` (``copies * size``).
    What a source's taken words lack of its target is less than any document that could still be added.  Documents without words are never taken.  A null source is a source.
    Rows with the same id, source and size share their fate.
    """
    size = word_count(F.col(text_col))
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size")))
    targets = written(source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies
    ))

    def with_rank(rows: DataFrame, plan: DataFrame, doc_id: str) -> DataFrame:
        expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        rank = F.when(F.col("size") > 0, _odds_rank(expected, F.col(doc_id), seed))
        joined = rows.join(broadcast_if_small(plan), rows["source"].eqNullSafe(plan["source"]), "left").drop(plan["source"])
        return joined.withColumn("certain", F.floor(expected)).withColumn("rank", rank)

    # Each step takes documents by rank until one does not fit what is left of the source's target.  The next
    # step goes on behind it, with the documents that fit.
    mark = f"struct<rank:double,id:{sizes.schema['id'].dataType.simpleString()}>"
    place = F.struct("rank", "id")
    left = F.when(F.col("source_size") > 0, F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size"))
    plan = targets.select(
        "*", F.coalesce(left, F.lit(0.0)).alias("gap"), F.lit(None).cast(mark).alias("after"), F.lit(True).alias("open"),
        F.array().cast(f"array<struct<after:{mark},stop:{mark},most:double>>").alias("steps"))
    plan = written(plan)
    while not (going := plan.where("open").drop("open", "steps")).isEmpty():
        offered = with_rank(sizes, going, "id").where(
            F.col("rank").isNotNull() & (F.col("size") <= F.col("gap")) & (F.col("after").isNull() | (place > F.col("after"))))
        stops = _first_beyond(offered.select("source", "rank", "id", "size", "gap"))
        # A source without a stop has no more documents that fit.
        this = F.struct("after", "stop", F.col("gap").alias("most"))
        plan = written(_joined(plan, stops).select(
            "source", "source_size", "target", F.coalesce("gap_left", "gap").alias("gap"), F.col("stop").alias("after"),
            (F.col("open") & F.col("stop").isNotNull()).alias("open"),
            F.when(F.col("open"), F.array_append("steps", this)).otherwise(F.col("steps")).alias("steps")))
    plan = plan.select("source", "source_size", "target", "steps")

    fate = with_rank(
        docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                    size.alias("size")), plan, "id")
    taken = F.exists("steps", lambda step: (
        (F.col("size") <= step["most"]) & (step["after"].isNull() | (place > step["after"])) & (step["stop"].isNull() | (place < step["stop"]))))
    once_more = F.col("rank").isNotNull() & F.coalesce(taken, F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("certain") + once_more.cast("long")).otherwise(0)
    mixed = fate.withColumn("copies", copies).select(
        "doc", F.struct("size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")).alias("fate"))
    return mixed.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != out_col], F.col("fate").alias(out_col))


def _first_beyond(offered: DataFrame) -> DataFrame:
    """Where each source's documents, taken by rank, first exceed its ``gap``, and what is left of that before.

    Returns source, stop (rank and id) and gap_left; sources whose documents all fit are left out.
    """
    # Find the slice of the rank scale in which the words run out, then the place inside it.
    ranked = offered.withColumn("slice", F.floor(F.col("rank") * SLICES))
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("slice"))
    last = written(
        slices.withColumn("before", upto - F.col("words"))
        .where((F.col("before") <= F.col("gap")) & (F.col("before") + F.col("words") > F.col("gap")))
        .select(F.col("source").alias("s"), F.col("slice").alias("in_slice"), "before"))
    inside = ranked.join(broadcast_if_small(last), F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("in_slice")))
    used = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id"))
    return (
        inside.withColumn("used", used).groupBy("source")
        .agg(F.min(F.when(F.col("used") > F.col("gap"), F.struct("rank", "id"))).alias("stop"),
             (F.first("gap") - F.coalesce(F.max(F.when(F.col("used") <= F.col("gap"), F.col("used"))), F.first("before"))).alias("gap_left"))
    )


def _joined(sources: DataFrame, more: DataFrame) -> DataFrame:
    """Add columns to a table of sources; a null source matches itself."""
    more = more.withColumnRenamed("source", "same_source")
    return sources.join(more, F.col("source").eqNullSafe(F.col("same_source")), "left").drop("same_source")
