"""The chunked ordered operators equal plain windows, whatever the chunking."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopkeep.operators.fold import guarded_fold, stretches
from shopkeep.operators.ordered import dense_ids, previous_value, rank_desc, running_total


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = 1 if i % 3 == 0 else rng.randint(2, 60)  # key 1 holds a third of the rows
        rows.append((i, key, rng.randint(-5, 9), rng.choice(["a", "b", "c", None]),
                     rng.randint(0, 40)))
    rows.append((3000, None, 4, "a", 1))  # a NULL key is a group of its own
    return spark.createDataFrame(rows, "id bigint, k bigint, v bigint, s string, t bigint")


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_running_total_equals_window(skewed, chunks):
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    expected = {r["id"]: r["x"] for r in skewed.select("id", F.sum("v").over(w).alias("x")).collect()}
    got = running_total(skewed, "v", ["k"], ["t", "id"], out="x", chunks=chunks)
    assert {r["id"]: r["x"] for r in got.collect()} == expected


@pytest.mark.parametrize("chunks", [1, 5])
def test_previous_value_equals_lag(skewed, chunks):
    w = Window.partitionBy("k").orderBy("t", "id")
    expected = {r["id"]: r["p"] for r in skewed.select("id", F.lag("s").over(w).alias("p")).collect()}
    got = previous_value(skewed, "s", ["k"], ["t", "id"], out="p", chunks=chunks)
    assert {r["id"]: r["p"] for r in got.collect()} == expected


@pytest.mark.parametrize("chunks", [1, 7])
def test_dense_ids_are_a_permutation_in_order(skewed, chunks):
    got = dense_ids(skewed, ["t", "id"], out="n", chunks=chunks).collect()
    order = sorted(got, key=lambda r: (r["t"], r["id"]))
    assert [r["n"] for r in order] == list(range(1, len(got) + 1))


@pytest.mark.parametrize("chunks", [1, 4])
def test_rank_desc_equals_sql_rank(skewed, chunks):
    data = skewed.withColumn("v", F.when(F.col("id") % 50 == 0, None).otherwise(F.col("v")))
    w = Window.partitionBy("k").orderBy(F.col("v").desc_nulls_first())
    expected = {r["id"]: r["r"] for r in data.select("id", F.rank().over(w).alias("r")).collect()}
    got = rank_desc(data, ["k"], "v", out="r", chunks=chunks)
    assert {r["id"]: r["r"] for r in got.collect()} == expected


@pytest.mark.parametrize("chunks", [1, 9, 60])
def test_guarded_fold_matches_python(spark, chunks):
    rng = random.Random(3)
    rows, opening = [], {1: 5, 2: 0, 3: 50, 5: -20, 6: 2000}
    for i in range(2000):
        key = rng.choice([1, 1, 1, 2, 3, 4, 5, 6])  # key 4 has no opening balance
        rows.append((i, key, rng.randint(-9, 8), opening.get(key), key in opening,
                     rng.random() > 0.05))
    df = spark.createDataFrame(rows, "row_id bigint, key bigint, delta bigint, opening bigint, "
                                     "known boolean, valid boolean")
    got = {r["row_id"]: (r["accepted"], r["balance"])
           for r in guarded_fold(df, num_partitions=3, chunks=chunks).collect()}
    assert len(got) == len(rows)
    bal = dict(opening)
    for row_id, key, delta, _, known, valid in rows:
        if not known:
            assert got[row_id] == (False, None)
            continue
        ok = valid and (delta >= 0 or bal[key] + delta >= 0)
        if ok:
            bal[key] += delta
        assert got[row_id] == (ok, bal[key])


def test_stretches_that_stay_above_zero_are_not_walked(spark):
    # One key holds all rows.  Its balance only runs dry in the third of ten stretches.
    rows = [(i, 7, -2 if 200 <= i < 300 else (3, -2)[i % 2], i // 100) for i in range(1000)]
    df = spark.createDataFrame(rows, "row_id bigint, key bigint, delta bigint, chunk int")
    inside = Window.partitionBy("key", "chunk").orderBy("row_id")
    found = stretches(df.withColumn("local", F.sum("delta").over(inside)).withColumn("opening", F.lit(10).cast("bigint")))
    assert [r.chunk for r in found.where("doubtful").collect()] == [2]


def test_size_estimate_is_known_for_a_scan(spark, data_root):
    import os
    from shopkeep.operators.sizing import UNKNOWN, estimated_bytes
    df = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_lines.parquet"))
    assert 0 < estimated_bytes(df) < UNKNOWN


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_fold_run_matches_scalar_walk(seed):
    import numpy as np
    from shopkeep.operators.fold import fold_run
    rng = random.Random(seed)
    n = 5000
    # long healthy stretches, then a dry stretch with dense rejections
    deltas = [rng.randint(-3, 6) if i < 2000 else rng.randint(-6, 2) for i in range(n)]
    valid = [rng.random() > 0.03 for _ in range(n)]
    start = rng.randint(-5, 20)
    acc, bal, end = fold_run(start, np.array(deltas, dtype="int64"), np.array(valid))
    b = start
    for i in range(n):
        ok = valid[i] and (deltas[i] >= 0 or b + deltas[i] >= 0)
        if ok:
            b += deltas[i]
        assert (bool(acc[i]), int(bal[i])) == (ok, b)
    assert end == b
