"""Allowing or blocking URLs: listed rules first, then a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
SHORTEST, LONGEST = 3, 5

# A small labelled table to start from: invented hosts and paths of usual kinds.
BLOCKED = """
casino-royal.example/slots  bigcasino.example/bonus  win-casino-online.example/  luckywin.example/jackpot  casino.example/play
free-bets.example/today  sports-bets.example/odds  betting-tips.example/bets  bets24.example/live  poker-bonus.example/win
cheap-pills.example/order  pills-online.example/buy  buy-meds-cheap.example/pills  cheapmeds.example/viagra  pharma-pills.example/rx
spam-links.example/farm  linkfarm.example/links  seo-spam.example/backlinks  content-farm.example/page  spamhost.example/x
ads-server.example/click  track-ads.example/pixel  adtracker.example/track  popup-ads.example/banner  click-track.example/ads
payday-loans.example/apply  fast-loans.example/cash  free-money.example/win  replica-watches.example/cheap  cheap-bags.example/replica
adult-cams.example/live  xxx-videos.example/free  sexcams.example/chat  porn-tube.example/watch  hot-singles.example/dating
free-iphone.example/win  prize-winner.example/claim  crypto-doubler.example/invest  miracle-diet.example/pills  torrent-warez.example/crack
"""
ALLOWED = """
city-library.example/catalog  www.university.example/physics/papers  news.example/world/2021  daily-times.example/article/12  museum.example/en/visit
recipes.example/bread  garden-club.example/roses  history-notes.example/rome  school.example/timetable  weather.example/forecast
blog.writer.example/on-reading  www.hospital.example/departments  science-journal.example/issue/4  docs.software.example/guide  wiki.example/Main_Page
forum.cycling.example/thread/77  travel-diary.example/norway  parliament.example/debates  court.example/opinions  music-school.example/lessons
www.bakery.example/menu  astronomy.example/comets  birdwatch.example/species  trains.example/routes  poetry.example/en/poems
m.newspaper.example/politics  linguistics.example/grammar  mathematics.example/proofs  theatre.example/programme  chess.example/openings
blog.gardener.example/en/42  www.teacher.example/fr/lecons/9  archive.example/de/1890.html  letters.example/es/17  photo-walks.example/paris
open-data.example/tables  standards.example/html  geology.example/rocks  cinema.example/reviews?page=2  health-advice.example/sleep
shop.books.example/novels  river-trust.example/maps  village.example/council  translations.example/en/3  farming.example/soil
philosophy.example/kant  kitchen.example/soup  running-club.example/results  crafts.example/knitting  robotics.example/arms
"""


# Paths found on sites of both kinds: each host is also listed with these, so that they count for neither.
COMMON_PATHS = ("", "/en/12", "/de/7/", "/fr/305.html", "/es/61")


def starter_labels(spark: SparkSession) -> DataFrame:
    """The labelled URLs above, as ``url`` and ``blocked``."""
    rows = [
        (f"https://{page}", blocked)
        for table, blocked in ((BLOCKED, True), (ALLOWED, False))
        for url in table.split()
        for page in (url, *(url.split("/")[0] + path for path in COMMON_PATHS))
    ]
    values = ", ".join(f"('{url}', {str(blocked).lower()})" for url, blocked in rows)
    return spark.sql(f"select * from values {values} as t(url, blocked)")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one.

    A rule such as ``example.org/en/`` fits its host and all subdomains where the path
    starts with the rule's path.
    """
    rule = verdict = F.lit(None).cast("string")
    for text in sorted(rules, key=len):  # the longest is asked first, as it wraps the others
        rule_host, slash, rule_path = text.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def _grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams of host and path; a mark tells the two apart."""
    def of(text: Column, mark: str) -> Column:
        text = F.concat(F.lit(mark), F.lower(text), F.lit(mark))
        every = F.sequence(F.lit(1), F.length(text))

        def grams(length: int) -> Column:
            return F.transform(every, lambda at: F.concat(F.lit(mark), F.substring(text, at, F.lit(length))))

        return F.concat(*map(grams, range(SHORTEST, LONGEST + 1)))

    return F.array_distinct(F.concat(of(host, "^"), of(path, "/")))


def train_url_model(labelled: DataFrame, penalty: float = 0.001) -> PipelineModel:
    """Fit the classifier to a small table with ``url`` and ``blocked``; rows with a null label are ignored."""
    rows = labelled.where("blocked is not null").select(
        _grams(url_host(F.col("url")), url_path(F.col("url"))).alias("url_grams"), F.col("blocked").cast("double").alias("url_label"))
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_grams", outputCol="url_features")
    regression = LogisticRegression(
        featuresCol="url_features", labelCol="url_label", predictionCol="url_blocked", probabilityCol="url_odds",
        rawPredictionCol="url_margin", regParam=penalty, standardization=False, maxIter=60)
    return Pipeline(stages=[counts, regression]).fit(rows)


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, url_col: str = "url", out_col: str = "judged") -> DataFrame:
    """Judge every URL of ``pages``; ``rules`` maps rules to ``allow`` or ``block``.

    Returns all columns of ``pages`` and struct column ``out_col``, which replaces one of that name: host, path, rule (null if
    none fits) and verdict, which is the rule's, else the classifier's.  A null URL, or one
    without ``://``, has an empty host and path; such a URL is allowed, as nothing speaks
    against it.
    """
    host, path = url_host(F.col("page")[url_col]), url_path(F.col("page")[url_col])
    split = pages.select(F.struct("*").alias("page")).withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    scored = train_url_model(labelled).transform(split.withColumns({"rule": rule, "listed": verdict, "url_grams": _grams(F.col("host"), F.col("path"))}))
    learned = F.when((F.col("url_blocked") == 1) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    judged = scored.select("page", F.struct("host", "path", "rule", F.coalesce("listed", learned).alias("verdict")).alias("result"))
    return judged.select(*[F.col(f"page.`{c}`").alias(c) for c in pages.columns if c != out_col], F.col("result").alias(out_col))
