import random
import re

from pyspark.sql import functions as F

from shopkeep.llm.decontamination import find_contamination
from shopkeep.llm.letters import lower_ascii
from tests.llm.rows import ODD, documents, words


def _words(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)


def _expected(texts, items, window):
    for text in texts:
        own, hits, found = _words(text), set(), set()
        for item, other in items:
            other = _words(other)
            size = min(window, len(other))
            passages = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)} if other else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in passages:
                    hits |= set(range(i, i + size))
                    found.add(str(item))
        yield len(own), sorted(hits), sorted(found)


def test_contamination_equals_brute_force(spark):
    pick = random.Random(12)
    items = [(i, " ".join(f"v{pick.randrange(4)}" if i % 3 else f"w{i * 50 + k}" for k in range(pick.randint(1, 40)))) for i in range(30)]
    items += [(30, None), (31, "--"), (32, "É, x"), (33, items[0][1]), (9, words(7000, 20)), (34, "y " * 15)]
    texts = [*ODD, "é X", "É x"]
    for _ in range(60):
        parts = [words(9000, pick.randint(0, 9))]
        for _ in range(pick.randint(0, 3)):
            own = _words(pick.choice(items)[1])
            a = pick.randint(0, max(0, len(own) - 5))
            parts += ["; ".join(own[a : a + pick.randint(3, 30)]).upper(), words(pick.randrange(9999), pick.randint(0, 3))]
        texts.append(" ".join(parts))
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r.lines for r in find_contamination(docs, benchmark, window=7, out_col="lines").collect()}
    expected = list(_expected(texts, items, window=7))
    assert [tuple(got[i]) for i in range(len(texts))] == expected
    assert sum(bool(hits) for _, hits, _ in expected) > 20


def test_empty_tables_and_repeated_rows(spark):
    docs = documents(spark, [words(0, 12), None])
    items = spark.createDataFrame([("q", words(0, 11)), ("q", words(1, 11))], "item_id string, text string")
    assert find_contamination(docs.limit(0), items).count() == 0
    assert [tuple(r.contamination) for r in find_contamination(docs, items.limit(0)).orderBy("doc_id").collect()] == [(12, [], []), (0, [], [])]
    twice = docs.unionByName(docs).unionByName(docs.withColumn("text", F.lit("other")))
    got = [(r.doc_id, len(r.contamination["hits"]), list(r.contamination["items"])) for r in find_contamination(twice, items).collect()]
    assert sorted(got) == [(0, 0, [])] + [(0, 12, ["q"])] * 2 + [(1, 0, [])] * 3


def test_only_ascii_letters_change_case(spark):
    everything = spark.range(1, 0x110000).where("id not between 55296 and 57343").select(F.col("id"), F.expr("decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')").alias("c"))
    changed = everything.where(lower_ascii(F.col("c")) != F.col("c"))
    assert {r.id for r in changed.collect()} == set(range(65, 91))
