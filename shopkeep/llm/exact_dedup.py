"""Exact de-duplication by content-defined chunks.

Each text is cut where its own content says so, at line ends, with limits on a chunk's length.
The distinct chunks of the whole corpus are compared byte by byte once, which gives each
a verified identifier.  Texts are then equal exactly when their ordered identifier lists
(recipes) are equal, and only those short lists are compared.  A long text therefore moves at
most once, as chunks, and chunks that many texts share are merged before they move.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.llm.tables import written

# A chunk runs to the first line end after 1,024 characters, or for 8,192 characters.
CHUNK = r"(?s).{1024,8191}?\n|.{1,8192}"


def _hash(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def exact_duplicates(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = _hash, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group the rows of ``docs`` whose texts are identical; the row with the largest id stays.

    Returns one row for each row of ``docs``: ``id_col``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``.  Nothing is normalised; a null text equals an
    empty one.  If the largest id itself occurs more than once, all rows with it are kept.
    ``chunk_hash`` only speeds up comparisons: different chunks with one hash are told apart.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    chunks = F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), chunks.alias("chunks"), F.sha2(text, 256).alias("text_sha256"))
    # Verified: every chunk text with its hash, once.  A hash with several texts numbers them.
    distinct = rows.select(F.explode("chunks").alias("chunk")).select(chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct()
    shared = distinct.groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash")
    clashes = written(distinct.join(shared, "hash"))
    if clashes.isEmpty():
        recipe = F.transform("chunks", lambda chunk: F.struct(chunk_hash(chunk).alias("hash"), F.lit(1).alias("number")))
        recipes = rows.select("id", "text_sha256", recipe.alias("recipe"))
    else:
        recipes = _numbered(rows, clashes, chunk_hash)
    recipes = written(recipes)
    groups = recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _numbered(rows: DataFrame, clashes: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Recipes when some hashes stand for several chunks: those chunks get different numbers."""
    numbers = clashes.withColumn("number", F.row_number().over(Window.partitionBy("hash").orderBy("chunk")))
    keyed = written(rows.withColumn("row", F.struct("id", "text_sha256", F.monotonically_increasing_id().alias("n"))))
    placed = keyed.select("row", F.posexplode_outer("chunks").alias("at", "chunk")).withColumn("hash", chunk_hash(F.col("chunk")))
    entry = F.struct("at", "hash", F.coalesce("number", F.lit(1)).alias("number"))
    whole = placed.join(numbers, ["hash", "chunk"], "left").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), entry))).alias("entries"))
    recipe = F.transform("entries", lambda e: F.struct(e["hash"].alias("hash"), e["number"].alias("number")))
    return whole.select("row.id", "row.text_sha256", recipe.alias("recipe"))
