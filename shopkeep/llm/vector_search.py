"""Exact search for the vectors with the highest inner products, by KD-trees.

Vectors are dealt into shards and queries into blocks, both of bounded size.  Each shard builds a
KD-tree by median splits with tight bounding boxes.  A query visits boxes best first, by
the highest inner product that any vector in the box could have, and stops when no
box can beat its k-th best score.  Each query first searches one shard; the k-th score found
there goes along to all other shards, where it prunes from the start.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopkeep.llm.tables import written

SHARD_ROWS = 20_000
BLOCK_ROWS = 2_000
LEAF_ROWS = 64


class KdTree:
    """A KD-tree over integer vectors, held as whole numbers in double precision."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(vectors))
        low, high, span, children = [], [], [], []
        todo = [(0, len(vectors), -1, 0)]
        while todo:
            start, end, parent, side = todo.pop()
            part = vectors[self.order[start:end]]
            low.append(part.min(axis=0))
            high.append(part.max(axis=0))
            span.append((start, end))
            children.append([-1, -1])
            node = len(span) - 1
            if parent >= 0:
                children[parent][side] = node
            width = high[-1] - low[-1]
            if end - start > leaf_rows and width.max() > 0:
                middle = (end - start) // 2
                by_widest = np.argpartition(part[:, width.argmax()], middle)
                self.order[start:end] = self.order[start:end][by_widest]
                todo += [(start, start + middle, node, 0), (start + middle, end, node, 1)]
        self.low, self.high, self.span, self.children = np.array(low), np.array(high), span, children
        self.vectors = vectors[self.order]

    def search(self, query: np.ndarray, own: int, ids: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """The k best (score, id) with a score of ``least`` or more, except id ``own``; ties to smaller ids.

        ``ids`` are the vectors' ids in the order of the tree.
        """
        bounds = np.maximum(query * self.low, query * self.high).sum(axis=1)
        best: list[tuple[float, int]] = []  # a heap with the worst on top, as (score, -id)
        boxes = [(-bounds[0], 0)]
        while boxes:
            bound, node = heapq.heappop(boxes)
            if -bound < least:
                break
            left, right = self.children[node]
            if left >= 0:
                heapq.heappush(boxes, (-bounds[left], left))
                heapq.heappush(boxes, (-bounds[right], right))
                continue
            start, end = self.span[node]
            scores = self.vectors[start:end] @ query
            for i in np.flatnonzero(scores >= least):
                found = (float(scores[i]), -int(ids[start + i]))
                if -found[1] == own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
                if len(best) == k:
                    least = max(least, best[0][0])
        return [(score, -i) for score, i in best]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def _search_shard(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    out: dict[str, list] = {"query_id": [], "id": [], "score": []}
    if len(vectors) and len(queries):
        tree = KdTree(_matrix(vectors["vector"]))
        ids = vectors["id"].to_numpy()[tree.order]
        for query, own, least in zip(_matrix(queries["vector"]), queries["id"].to_pylist(), queries["least"].to_pylist(), strict=True):
            for score, i in tree.search(query, own, ids, k, -math.inf if least is None else float(least)):
                out["query_id"].append(own)
                out["id"].append(i)
                out["score"].append(int(score))
    return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that hold a null or no finite number."""
    real = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(real, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(sound, F.lit(False)), F.transform(real, lambda x: F.floor(x * scale)))


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each row that ``is_query`` selects.

    Returns query_id, rank (from 1), ``id_col`` and score; fewer rows where there are fewer
    candidates.  Components are first turned into ``floor(256 * x)``.  A row never finds its own id.
    Equal scores go to the smaller id.  Vectors that are null, empty, or hold a null or no finite number take no
    part, and vectors of different lengths don't meet.  Scores are exact below 2**53.
    """
    rows = written(vectors.select(F.col(id_col).alias("id"), whole_vector(F.col(vector_col)).alias("vector"), is_query.alias("asks"))
                   .where("size(vector) > 0 and id is not null").withColumn("length", F.size("vector")))
    n, asked = rows.agg(F.count("*"), F.count(F.when(F.col("asks"), 1))).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(asked / block_rows))
    own_shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    own_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    number = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    key = ["length", "shard", "block"]
    index = rows.select("id", "vector", "length", own_shard.alias("shard"), number(blocks).alias("block"))
    queries = rows.where("asks").select("id", "vector", "length", own_block.alias("block"))
    home = F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int")

    def search(asking: DataFrame) -> DataFrame:
        asking = asking.select(*[F.col(c).alias(c) for c in asking.columns])  # both sides come from one table
        return index.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(
            lambda left, right: _search_shard(left, right, k), "query_id long, id long, score long")

    found = written(search(queries.select("*", home.alias("shard"), F.lit(None).cast("long").alias("least"))))
    if shards > 1:
        kth = found.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k).drop("n")
        others = queries.select("*", number(shards).alias("shard")).where(F.col("shard") != home)
        found = found.unionByName(search(others.join(kth.withColumnRenamed("query_id", "id"), "id", "left")))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
