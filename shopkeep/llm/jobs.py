"""The text jobs with their parameters, each a function of (spark, data_dir).

``data_dir`` holds the Parquet tables ``documents``, ``pages`` and ``embeddings``.  Tokenizer files are
taken from the folder that the environment variable TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm import (
    bpe, decontamination, exact_dedup, jaccard_join, language_id, line_dedup, mixing, repetition, spelling, token_counts,
    url_filter, vector_search,
)
from shopkeep.llm.tables import read_table, written

TOKENIZER = "byte_bpe_50k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that classifiers are never trained on."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.train_language_model(docs.where(~held_out(F.col("doc_id"))))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long runs of lines that occur earlier, with counts of lines and words removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "text", "lines.total", "lines.removed", "lines.removed_words")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(), limit=512)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes from every document, sources weighing 5, 2 and 1 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file())


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, from a model trained on four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_model(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the identical ones stays."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near duplicates."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, among all vectors."""
    return vector_search.top_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES, url_filter.starter_labels(spark)).select("page_id", "judged.*")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words it shares with benchmark items in passages of ten, and with which items."""
    docs, items = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    found = decontamination.find_contamination(docs.select("doc_id", "text"), items)
    hits, item_ids = F.size("contamination.hits").cast("long"), F.col("contamination.items")
    return found.select(
        "doc_id", F.col("contamination.n_words").cast("long").alias("n_words"), hits.alias("n_hit"), F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For every document: its number of repetitive stretches, the longest one, and digests of all and of the text without repeats."""
    found = repetition.collapse_repetition(docs.select("doc_id", "text"))
    runs = F.col("repetition.runs")
    # The first of the longest stretches.
    longest = F.array_min(F.transform(runs, lambda r: F.struct((-r.length).alias("order"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("repetition.collapsed"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The usual form of every word of five letters or more that occurs three times or more in all texts."""
    return spelling.spelling_variants(written(spelling.count_words(docs)))
