import os
import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, keep_known_languages, keep_one_of_near_duplicates, run
from tests.llm.rows import documents, words


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    before = docs
    for name, stage in STAGES[:-1]:
        after = stage(spark, before, data_root).checkpoint()
        assert after.dtypes == before.dtypes, name
        assert 0 < after.count(), name
        before = after
    assert run(spark, os.path.join(data_root, "odd")).count() == before.count()


def test_stages_accept_clashing_columns_and_empty_tables(spark):
    docs = documents(spark, [words(100 * i, 60) for i in range(6)] + [None, ""], lang="en")
    for name, stage in STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        assert stage(spark, docs, "").count() > 0, name


def test_texts_in_three_languages_stay(spark):
    # Made-up languages, each of its own syllables.
    pick = random.Random(3)
    text = lambda syllables: " ".join("".join(pick.choices(syllables, k=3)) for _ in range(40))
    languages = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ein", "zer"], "cc": ["жу", "до", "ре"]}
    docs = documents(spark, [" ".join(text(s) for s in languages.values())]).withColumn("source", F.lit("notice"))
    for lang, syllables in languages.items():
        docs = docs.unionByName(documents(spark, [text(syllables) for _ in range(60)], lang=lang))
    assert keep_known_languages(spark, docs, "").where("source = 'notice'").count() == 1


def test_documents_stay_if_none_is_labelled(spark):
    docs = documents(spark, [words(100 * i, 60) for i in range(5)] + ["12 34", None])
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3, 4}


def test_one_of_each_repeated_row_and_near_duplicate_stays(spark):
    docs = documents(spark, [words(0, 60), words(0, 59), words(500, 60), None])
    kept = keep_one_of_near_duplicates(spark, docs.unionByName(docs), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
