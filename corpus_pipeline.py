"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns what the next one works on.  Between stages the
documents are written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm import bpe, jaccard_join, language_id, line_dedup, mixing
from shopkeep.llm.jobs import language_model, tokenizer_file
from shopkeep.llm.tables import free_name, read_table, written
from shopkeep.session import new_work_dir

# A document is rejected if its words' most likely languages have less than this mean probability.
LEAST_LANGUAGE_CERTAINTY = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, or whose words are in no language that the labelled ones are in.

    If no document is labelled, no language is known to be wrong, and all documents with letters stay.
    """
    name = free_name(docs, "language")
    model = language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\pL"))
    found = language_id.identify_languages(docs, model, out_col=name)
    known = (F.col(name)["name"] != language_id.UNKNOWN) & (F.col(name)["certainty"] >= LEAST_LANGUAGE_CERTAINTY)
    return found.where(known).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete long runs of lines that occur earlier; documents that keep no word go."""
    name = free_name(docs, "lines")
    cleaned = line_dedup.remove_repeated_lines(docs, out_col=name)
    kept = cleaned.where((F.col(name)["removed"] == 0) | (mixing.word_count(F.col("text")) > 0))
    return _with_length(kept.select(*docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows that agree in id and text, one stays.
    """
    groups = jaccard_join.near_duplicates(docs.select("doc_id", "text"))
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    name = free_name(docs, "mix")
    mixed = mixing.mix(docs, out_col=name).where(F.col(name)["copies"] > 0)
    return mixed.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)["copies"]))).drop(name)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe.encode_and_decode(docs, tokenizer_file(), with_ids=True).drop("decoded")


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text, if the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    root = new_work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{root}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
