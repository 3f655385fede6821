import random

import numpy as np

from shopkeep.llm.repetition import collapse_repetition, find_runs
from tests.llm.rows import ODD, documents, words


def _runs(items, least=6):
    """Every maximal run, by trying all periods at all places."""
    found, n = {}, len(items)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and items[end] == items[end + period]:
                end += 1
            if end + period - start >= max(least, 4 * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _made_up(pick, length):
    """Words with stretches that repeat, some within others."""
    items = []
    while len(items) < length:
        part = [pick.randrange(3) for _ in range(pick.randint(1, 9))]
        if pick.random() < 0.3:
            part = part * pick.randint(2, 6) + [pick.randrange(3)]
        items += part * pick.choice([1, 1, 2, 4, 5, 9])
    return items[:length]


def test_runs_of_numbers_equal_brute_force():
    pick = random.Random(8)
    for length in [0, 1, 3, 4, 5, 6, 7, 8, 30, 100, 400] * 20:
        items = _made_up(pick, length)
        found = find_runs(np.array(items, dtype=np.int64))
        got = zip(found.start.tolist(), found.length.tolist(), found.period.tolist(), strict=True)
        assert list(got) == _runs(items, least=4)


def test_runs_where_fingerprints_are_equal_by_chance():
    # Sums of powers can't tell the two halves of this sequence apart.
    thue = np.array([bin(i).count("1") % 2 for i in range(1 << 11)])
    items = np.concatenate([thue, 1 - thue, thue, 1 - thue, np.tile(thue[:700], 5), [2]])
    found = find_runs(items)
    got = zip(found.start.tolist(), found.length.tolist(), found.period.tolist(), strict=True)
    assert list(got) == _runs(items.tolist(), least=4)


def test_texts_lose_all_but_the_first_period(spark):
    pick = random.Random(2)
    texts = ODD + [" ".join(f"w{i}" for i in _made_up(pick, n)) for n in range(3, 80)]
    texts += ["a b  a\nb A B a b a b a b", words(0, 9) + " and on" * 200_000, "Same same " * 4]
    got = {r.doc_id: r for r in collapse_repetition(documents(spark, texts), out_col="lines").collect()}
    for i, text in enumerate(texts[:-2]):
        own = (text or "").encode().split()
        runs = _runs(own)
        assert [tuple(r) for r in got[i].lines.runs] == runs
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i].lines.collapsed.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert got[i].mix == "x" and got[i].text == text
    assert got[len(texts) - 2].lines.collapsed == words(0, 9) + " and on"
    assert got[len(texts) - 1].lines.collapsed == "Same same"
    assert collapse_repetition(documents(spark, texts).limit(0)).count() == 0
