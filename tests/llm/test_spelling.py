import random

from shopkeep.llm.spelling import count_words, spelling_variants
from tests.llm.rows import documents


def _one_edit(a, b):
    """Whether one inserted, deleted or replaced letter makes ``b`` of ``a``, by trying all."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    def root(word):
        while rows[word][0]:
            word = rows[word][0]
        return word
    return sorted((w, form, root(w), *rest) for w, (form, *rest) in rows.items())


def test_variants_equal_brute_force(spark):
    pick = random.Random(6)
    counts = {"a": 1, "b": 2, "ab": 9, "é": 2, "ß" * 300: 1, "ß" * 301: 2, "x" * 3000: 3}
    while len(counts) < 500:
        word = "".join(pick.choices("abcáñz", k=pick.randint(2, 7)))
        counts[word] = pick.choice([1, 2, 2, 3, 5, 10, 40])
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n long")
    for tile_words in (7, 2048):
        got = spelling_variants(table, tile_words=tile_words)
        assert sorted(map(tuple, got.collect())) == _variants(counts)
    assert spelling_variants(table.limit(0)).count() == 0


def test_chains_of_forms_end_at_one_root(spark):
    chain = {"abcdefghij"[: i + 1]: 2**i for i in range(10)}
    got = spelling_variants(spark.createDataFrame([*chain.items()], "word string, n long"))
    assert {r.root for r in got.collect()} == {"abcdefghij"}


def test_words_of_texts(spark):
    texts = [None, "", "Straße, straße STRASSE; 12 жук", "ÉCOLE École naïve×naïve-x", "x" * 5000]
    got = {r.word: r.n for r in count_words(documents(spark, texts), least_length=3, least_count=1).collect()}
    assert got == {"straße": 2, "strasse": 1, "École": 2, "naïve×naïve": 1, "x" * 5000: 1}
    assert [r.word for r in count_words(documents(spark, texts), least_length=6, least_count=2).collect()] == ["straße"]
    assert count_words(documents(spark, texts).limit(0)).count() == 0
