import pytest

from shopkeep.llm.mixing import mix
from tests.llm.rows import ODD, documents, words


def _targets(sizes):
    """Share by weight again and again until no target exceeds three times its source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else share[s] for s in names}
        full |= over


def test_sources_reach_their_targets(spark):
    counts = {"a": 40, "b": 300, "c": 200, None: 150, "é": 3, "Z": 100}
    docs = documents(spark, ODD, source="b")
    for source, n in counts.items():
        docs = docs.unionByName(documents(spark, [words(i, 5 + i * 7 % 60) for i in range(n)], source=source).selectExpr(
            f"doc_id + {1000 * (1 + list(counts).index(source))} as doc_id", *docs.columns[1:]))
    got = [r.asDict(True) for r in mix(docs, out_col="m").select("source", "doc_id", "m", "mix").collect()]
    again = [r.asDict(True) for r in mix(docs.repartition(7), out_col="m").select("source", "doc_id", "m", "mix").collect()]
    key = lambda r: (r["source"] or "~", r["doc_id"])
    assert sorted(got, key=key) == sorted(again, key=key)
    sizes = {s: sum(r["m"]["size"] for r in got if r["source"] == s) for s in counts}
    for source, target in _targets(sizes).items():
        mine = [r["m"] for r in got if r["source"] == source]
        assert mine[0]["source_size"] == sizes[source]
        assert mine[0]["target"] == pytest.approx(target)
        assert abs(sum(m["taken"] for m in mine) - target) <= 65  # the size of one document
        assert all(m["taken"] == m["copies"] * m["size"] <= 3 * m["size"] for m in mine)


def test_long_documents_leave_no_gap_that_others_fit(spark):
    docs = documents(spark, [words(i, 4000 if i % 500 == 0 else 8) for i in range(3000)], source="a").unionByName(
        documents(spark, [words(i, 8) for i in range(2000)], source="b"))
    for seed in (1, 2):
        mine = [r.mix for r in mix(docs, weights=(1.0, 1.0), seed=seed).where("source = 'a'").select("mix").collect()]
        assert any(m.copies == 0 and m.size == 8 for m in mine)
        assert 0 <= mine[0].target - sum(m.taken for m in mine) < 8


def test_no_words_and_no_rows(spark):
    docs = documents(spark, [None, "", " "])
    assert {tuple(r.mix) for r in mix(docs).collect()} == {(0, 0, 0.0, 0, 0)}
    assert mix(docs.limit(0)).count() == 0
