import numpy as np
import pytest
from pyspark.sql import functions as F

from shopkeep.llm.tool_calls import link_tool_calls
from shopkeep.llm.url_filter import filter_urls, starter_labels
from shopkeep.llm.vector_search import top_products

RULES = {"net/": "block", "example.net/en/": "allow"}


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(20_000, 2_000), (40, 3)])
def test_top_products_equal_brute_force(spark, shard_rows, block_rows):
    random_numbers = np.random.RandomState(2)
    vectors = [[float(x) for x in v] for v in np.round(random_numbers.randn(200, 6), 1)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], vectors[0]]
    rows = list(enumerate(vectors + odd))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_products(table, F.col("vec_id") % 10 == 0, 5, shard_rows, block_rows).collect()))
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(expected)
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_urls_follow_the_longest_rule_or_the_classifier(spark):
    # Made-up addresses, none of them in the starter labels.
    cases = {
        "http://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/#top": ("example.net", "/de/", "net/", "block"),
        "http://xexample.net/en/": ("xexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "https://www.mega-casino-bonus.example.org/en/5": ("www.mega-casino-bonus.example.org", "/en/5", None, "block"),
        "https://cheap-pills-now.example.com/fr/": ("cheap-pills-now.example.com", "/fr/", None, "block"),
        "https://www.botany-lectures.example.org/en/5": ("www.botany-lectures.example.org", "/en/5", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x", "x") for u in cases], "url string, host string, url_grams string")
    got = {r.url: tuple(r.judged) for r in filter_urls(pages, RULES, starter_labels(spark)).collect()}
    assert got == cases
    assert filter_urls(pages.limit(0), RULES, starter_labels(spark)).count() == 0


def test_tool_calls_are_ordered_checked_and_written(spark):
    # Made-up calls: a chain that was logged backwards, a circle, and one of each fault.
    calls = [("c", 9 - i, f"k{i}", "add", '{"y": 2, "x": 1}', f"k{i - 1}" if i else None) for i in range(9)]
    calls += [("d", 1, "p", "add", "{}", "q"), ("d", 2, "q", "add", "{}", "p"), ("d", 3, "r", "none", "{}", None),
              ("d", 4, "s", "add", '{"x": "1", "z": 0}', "missing"), ("d", 5, "t", "add", "no json", None), (None, 1, None, "add", None, None)]
    results = [("c", 20 + i, f"k{i}", f"r{i}") for i in range(8)] + [("d", 9, "lost", "?"), ("d", 8, "s", None)]
    schema = spark.sql("""select 'add' tool, array(named_struct('name', 'x', 'type', 'integer', 'required', true),
                          named_struct('name', 'y', 'type', 'number', 'required', false)) parameters""")
    linked = link_tool_calls(
        spark.createDataFrame(calls, "conv_id string, turn int, call_id string, tool string, arguments string, needs string"),
        spark.createDataFrame(results, "conv_id string, turn int, call_id string, content string"), schema).collect()
    got = {(r.conv_id, r.call_id): r for r in linked}
    assert len(got) == len(linked) == len(calls) + 1
    chain = sorted((r for r in linked if r.conv_id == "c"), key=lambda r: (r.after_turn, r.depth))
    assert [r.call_id for r in chain] == [f"k{i}" for i in range(9)]
    assert got["c", "k0"].json == '{"arguments":{"x":1,"y":2},"id":"k0","result":"r0","tool":"add"}'
    assert {k[1]: r.status for k, r in got.items() if k[0] != "c"} == {
        "p": "cyclic", "q": "cyclic", "r": "unknown_tool", "s": "bad_arguments", "t": "bad_arguments", "lost": "no_call", None: "bad_arguments"}
    assert got["c", "k8"].status == "no_result" and got["c", "k1"].status == "ok"
    assert got["d", "s"].errors == ["x is not integer", "unknown z"]
