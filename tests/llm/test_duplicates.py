import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopkeep.llm.exact_dedup import exact_duplicates
from shopkeep.llm.jaccard_join import InvertedLists, distance, least_overlap, near_duplicates, parity_sketch
from shopkeep.llm.line_dedup import remove_repeated_lines
from shopkeep.llm.shingles import shingle_sets
from tests.llm.rows import ODD, documents, words


def test_exact_duplicates_with_and_without_hash_clashes(spark):
    long = "\n".join(words(i, 300) for i in range(30))
    texts = [*ODD, *ODD, long, long + " ", long, "ab", "ba", "a", "b"]
    docs = documents(spark, texts)
    members = {}
    for i, text in enumerate(texts):
        members.setdefault(text or "", []).append(i)
    for options in ({}, {"chunk_hash": lambda chunk: F.length(chunk) % 3}):
        got = {r.doc_id: r for r in exact_duplicates(docs, **options).collect()}
        for i, text in enumerate(texts):
            group = members[text or ""]
            digest = hashlib.sha256((text or "").encode()).hexdigest()
            assert tuple(got[i]) == (i, max(group), len(group), i == max(group), digest)
    assert exact_duplicates(docs.limit(0)).count() == 0


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))} if found else set()


def _components(texts):
    sets, label = [_shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    return [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, label, strict=True))]


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(4)
    texts = [*ODD, "One", "a B", "a b"]
    for group in range(12):
        base = words(1000 * group, pick.choice([6, 30, 90, 400])).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 25))):
                copy[pick.randrange(len(copy))] = f"e{pick.randrange(10**6)}"
            texts.append(" ".join(copy + ["shared passage of some seven words here"] * pick.randint(0, 1)))
    got = sorted(tuple(r) for r in near_duplicates(documents(spark, texts)).collect())
    assert got == _components(texts)


def test_the_only_link_is_neither_to_the_first_nor_to_the_last_leading_document(spark):
    # Each of three shorter texts shares other first shingles with the longest text, and only the middle one is similar.
    order = sorted((f"w{i}" for i in range(256)), key=lambda w: int(shingle_sets(pa.array([w]), 1)[0][0]))
    first, rest = order[:65], order[65:]
    texts = [[*first[:22], *rest[22:], *"abcdef"], first[22:44] + rest, [*first[44:], *rest[:-22], *"ghijkl"], order]
    got = near_duplicates(documents(spark, [" ".join(t) for t in texts]), width=1).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 1}


def test_near_duplicates_of_an_empty_table_and_of_texts_without_words(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0
    assert sorted(map(tuple, near_duplicates(documents(spark, [None, "", " "])).collect())) == [(0, 0, 0), (1, 0, 1), (2, 0, 2)]


def test_search_and_sketch_miss_no_similar_set():
    random_numbers = np.random.RandomState(1)
    base = np.unique(random_numbers.randint(0, 2**63 - 1, 520, dtype=np.int64).astype(np.uint64))
    sets = []
    for kept in range(250, 521, 5):
        other = random_numbers.randint(0, 2**63 - 1, random_numbers.randint(0, 200), dtype=np.int64).astype(np.uint64)
        sets.append(np.unique(np.concatenate([base[:kept], other])))
    expected = [i for i, s in enumerate(sets) if len(np.intersect1d(s, base)) >= least_overlap(len(s), len(base))]
    assert 5 < len(expected) < len(sets)
    assert InvertedLists(sets).similar(base).tolist() == expected
    sketch = parity_sketch(base)
    passed = [i for i, s in enumerate(sets) if np.isfinite(distance(sketch, len(base), parity_sketch(s)[None], np.array([len(s)]))[0])]
    assert set(expected) <= set(passed)


def _without_repeats(texts, least):
    """Delete lines of runs with at least ``least`` words that occur earlier, by trying every run."""
    lines = [[(n, line) for n, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    runs = {}
    for doc, own in enumerate(lines):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if sum(len(line.split()) for _, line in own[a:b]) >= least:
                    runs.setdefault(tuple(line for _, line in own[a:b]), []).append((doc, own[a][0], own[b - 1][0]))
    dropped = {(doc, n) for places in runs.values() for doc, a, b in sorted(places)[1:] for n in range(a, b + 1)}
    return ["\n".join(line for n, line in enumerate(t.split("\n")) if (doc, n) not in dropped) if t is not None else None
            for doc, t in enumerate(texts)]


def test_repeated_lines_equal_brute_force(spark):
    pick = random.Random(9)
    pool = [words(20 * i, pick.choice([1, 3, 8, 15])) for i in range(12)] + ["", " a\tb  c\r d\x0be\ff ", "\t", words(900, 25)]
    texts = [None, "", "\n"] + ["\n".join(pick.choice(pool) for _ in range(pick.randint(1, 9))) for _ in range(60)]
    texts += ["\n".join(pool[:6]), "\n".join(["new", *pool[:6], "end"]), pool[-1], pool[-1]]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in remove_repeated_lines(docs, min_words=20, out_col="found").collect()}
    expected = _without_repeats(texts, 20)
    assert [got[i].text for i in range(len(texts))] == expected
    assert expected[-1] == "" and expected != texts
    assert got[5].lines == "x" and got[5].found.total == len(texts[5].split("\n"))
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_lines_of_very_long_documents(spark):
    block = [words(10 * i, 10) for i in range(7)]
    same, mixed = "again and again\n" * 40_000, "\n".join([*block, *(f"line {i}" for i in range(40_000)), *block])
    got = [r.text for r in remove_repeated_lines(documents(spark, [same, mixed, mixed])).orderBy("doc_id").collect()]
    # Every window of lines but the first occurs earlier, one line further up.
    assert got[0].count("again and again") == 1 and got[0].endswith("\n")
    assert got[1] == mixed.removesuffix("\n" + "\n".join(block))
    assert got[2] == ""
