"""Landing-to-clean ingestion of the nine shop tables.

Each table is read with its declared schema (a file with missing or mistyped columns
is refused before anything is written), copies of a row are kept once, and every
distinct row is tested against the NOT NULL, CHECK, enum and length rules in one pass.
Rows breaking any rule go to a quarantine table together with the names of the rules
they break; the rest form the new clean table.  Every load is written to a new folder.
:func:`ingest_and_publish` makes it the current one, in place of the previous load.  Parents are written before
children.  Foreign keys do not quarantine (see the foreign-key check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.plans.quality import enum_test, length_test, rule_test
from shopkeep.schema import (CHECK_RULES, ENUM_COLUMNS, LOAD_ORDER, MAX_LENGTHS, id_column,
                             not_null_columns)
from shopkeep.sources import distinct_rows, load_table
from shopkeep.sources.published import new_load, publish


def broken_rules(table: str) -> Column:
    """Array of 'kind:column' names of the rules a row of ``table`` breaks."""
    tests = [(f"not_null:{c}", F.col(c).isNull()) for c in not_null_columns(table)]
    tests += [(f"check:{r.column}", rule_test(r)) for r in CHECK_RULES if r.table == table]
    tests += [(f"enum:{c}", enum_test(c, labels)) for t, c, labels in ENUM_COLUMNS if t == table]
    tests += [(f"length:{c}", length_test(c, n)) for t, c, n in MAX_LENGTHS if t == table]
    return F.filter(F.array(*[F.when(test, F.lit(name)) for name, test in tests]),
                    lambda x: x.isNotNull())


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) of rows tagged with their :func:`broken_rules`."""
    return (tagged.where(F.size("broken_rules") == 0).drop("broken_rules"), tagged.where(F.size("broken_rules") > 0))


def ingest(spark: SparkSession, data_dir: str, out_root: str,
           tables: list[str] | None = None) -> DataFrame:
    """Load, de-duplicate, validate and write the landed tables under ``out_root``.

    Returns one row per table: table, rows_read, repeated, quarantined, written.
    """
    names = [n for n in LOAD_ORDER if tables is None or n in tables]
    raw = {n: load_table(spark, data_dir, n) for n in names}
    stats = []
    for name in names:
        # Both outputs come from one pass over the distinct rows.
        tagged = distinct_rows(raw[name], id_column(name)).withColumn("broken_rules", broken_rules(name)).persist()
        try:
            good, bad = split_valid(tagged)
            bad.write.mode("errorifexists").parquet(f"{out_root}/quarantine/{name}")
            good.write.mode("errorifexists").parquet(f"{out_root}/clean/{name}")
        finally:
            tagged.unpersist()
        rows_read = raw[name].count()
        quarantined, written = (spark.read.parquet(f"{out_root}/{part}/{name}").count() for part in ("quarantine", "clean"))
        stats.append((name, rows_read, rows_read - quarantined - written, quarantined, written))
    return spark.createDataFrame(
        stats, "table string, rows_read bigint, repeated bigint, quarantined bigint, written bigint")


def ingest_and_publish(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """:func:`ingest` all tables and make the clean and quarantined ones the current load in ``root``."""
    load = new_load(root)
    report = ingest(spark, data_dir, load)
    publish(spark, root, load, {n: f"{load}/clean/{n}" for n in LOAD_ORDER}
            | {f"quarantine_{n}": f"{load}/quarantine/{n}" for n in LOAD_ORDER})
    return report
