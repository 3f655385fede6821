import random
from itertools import product

import numpy as np
import pytest

from shopkeep.llm.language_id import fit, forward_backward, identify_languages, label_words, posterior, train_language_model
from tests.llm.rows import ODD, documents

# Two made-up languages that share some words.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "zer"]}


def _texts(lang, count, seed):
    pick = random.Random(seed)
    word = lambda: pick.choice(["a", "in"]) if pick.random() < 0.2 else "".join(pick.choices(SYLLABLES[lang], k=pick.randint(2, 4)))
    return [" ".join(word() for _ in range(40)) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return fit(_texts("aa", 60, 1) + _texts("bb", 60, 2), ["aa"] * 60 + ["bb"] * 60)


def test_held_out_texts_are_recognised(spark, model):
    texts = _texts("aa", 50, 3) + _texts("bb", 50, 4)
    got = {r.doc_id: r for r in identify_languages(documents(spark, texts), model, out_col="found").collect()}
    assert np.mean([got[i].found.name == ("aa" if i < 50 else "bb") for i in range(100)]) >= 0.98
    assert all(0.5 <= r.found.score <= 1 and r.language == "x" for r in got.values())


def test_words_of_mixed_text_are_labelled(model):
    labels = label_words(_texts("aa", 1, 5)[0] + " " + _texts("bb", 1, 6)[0], model)
    truth = ["aa"] * 40 + ["bb"] * 40
    assert np.mean([a == b for a, b in zip(labels, truth, strict=True)]) > 0.9


def test_odd_texts(spark, model):
    got = {r.doc_id: r.language for r in identify_languages(documents(spark, [*ODD, "— 12 …"]), model).collect()}
    for i, text in enumerate([*ODD, "— 12 …"]):
        assert (got[i].name == "und") == (not any(c.isalpha() for c in text or "")), repr(text)
        assert 0 <= got[i].score <= 1


def test_training_without_labels(spark):
    docs = documents(spark, ["some text", None])
    model = train_language_model(docs)
    assert {r.language.name for r in identify_languages(docs, model).collect()} == {"und"}


def test_short_texts_and_rare_languages_are_learned(spark):
    # Made-up texts of six words; most rows are copies of one text, and one language is rare.
    short = {lang: [" ".join(t.split()[:6]) for t in _texts(lang, 90, 7)] for lang in SYLLABLES}
    rare = [f"жук{'аои'[i % 3]} дом{'аои'[i // 3 % 3]} лес мир" for i in range(9)]
    docs = documents(spark, short["aa"][:60] + short["aa"][:1] * 3000, lang="aa").unionByName(
        documents(spark, short["bb"][:60], lang="bb")).unionByName(documents(spark, rare, lang="cc"))
    model = train_language_model(docs)
    texts = short["aa"][60:] + short["bb"][60:] + rare
    got = {r.doc_id: r.language for r in identify_languages(documents(spark, texts), model).collect()}
    truth = ["aa"] * 30 + ["bb"] * 30 + ["cc"] * 9
    assert np.mean([got[i].name == lang for i, lang in enumerate(truth)]) > 0.9


def test_forward_backward_equals_enumeration():
    random_numbers = np.random.RandomState(0)
    lengths = [4, 0, 2, 5]
    first = np.concatenate([[0], np.cumsum(lengths)])
    local, step = random_numbers.rand(first[-1], 3) + 0.1, random_numbers.rand(3, 3) + 0.1
    got = posterior(*forward_backward(local, first, step))
    for start, length in zip(first[:-1], lengths, strict=True):
        total = np.zeros((length, 3))
        for path in product(range(3), repeat=length):
            weight = np.prod([local[start + t, s] for t, s in enumerate(path)]) * np.prod([step[a, b] for a, b in zip(path, path[1:])])
            for t, s in enumerate(path):
                total[t, s] += weight
        if length:
            assert np.allclose(got[start : start + length], total / total.sum(axis=1, keepdims=True))
