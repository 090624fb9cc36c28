"""Filtering URLs by many pattern rules without trying every rule on every URL.

A rule can only fit a URL that has all words of the rule.  So each rule is filed
under the one of its words that fewest URLs have; the words of a URL fetch the
rules filed under them, and only those run their regular expressions.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class Rule(NamedTuple):
    name: str
    verdict: str
    pattern: str  # searched in host and path
    words: tuple[str, ...]  # whole words of every URL that fits
    rank: int  # the highest one that fits decides


def site_rule(verdict: str, place: str) -> Rule:
    """A host with all its subdomains, and the beginning of a path there."""
    host, path = place.split("/", 1)
    words = re.findall("[a-z0-9]+", host)
    words += re.findall("[a-z0-9]+(?![a-z0-9]*$)", path.lower())  # the last one may go on
    return Rule(place, verdict, rf"(?s)^([^/]*\.)?{re.escape(host)}/{re.escape(path)}", tuple(words), 1000 + len(place))


SITES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)

#: Pages without text worth keeping, wherever they are.
PAGES = tuple(
    Rule(word, "block", rf"(?i)(^|[./-]){word}([./-]|$)", (word,), 1)
    for word in ("ads", "adserver", "adult", "banner", "captcha", "cart", "casino", "checkout", "login", "logout", "poker", "porn", "register", "signin", "signup", "xxx")
)


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both are empty without "://"."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*(/[^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumns({"host": F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def judge_urls(urls: DataFrame, url: str = "url", rules: tuple[Rule, ...] = SITES + PAGES) -> DataFrame:
    """Each different URL with host, path, and the name, verdict and rank of the
    rule that decides, null where none fits.

    A null URL is one of its own with empty host and path.  Among rules of equal
    rank the first by name decides.  An empty table gives an empty one.
    """
    spark = urls.sparkSession
    different = with_host_and_path(urls.select(F.col(url).alias("url")).distinct())
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("[a-z0-9]+"), F.lit(0)))
    words = different.select("url", F.concat("host", "path").alias("place"), F.explode(words).alias("word"))

    table = spark.createDataFrame(list(rules), "name string, verdict string, pattern string, words array<string>, rank int")
    filed = table.withColumn("word", F.explode("words")).drop("words")
    common = words.join(F.broadcast(filed.select("word").distinct()), "word").groupBy("word").agg(F.count("*").alias("n"))
    rarest = Window.partitionBy("name").orderBy(F.coalesce("n", F.lit(0)), "word")
    index = filed.join(common, "word", "left").withColumn("nth", F.row_number().over(rarest)).filter("nth = 1").drop("nth", "n")
    fits = words.join(F.broadcast(index), "word").filter(F.expr("place RLIKE pattern"))  # at most one row per rule
    best = fits.groupBy("url").agg(F.min_by(F.struct("name", "verdict", "rank"), F.struct(-F.col("rank"), "name")).alias("rule"))
    return different.join(best, "url", "left").select("url", "host", "path", "rule.*")


def pages_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to allow or block each page, by its URL; what no rule names is allowed."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    judged = judge_urls(pages).withColumnRenamed("url", "judged")
    return pages.join(judged, F.col("url").eqNullSafe(F.col("judged"))).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("rank") >= 1000, F.col("name")).alias("rule"),
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rank") < 1000, F.col("name")).alias("page_rule"),
    )
