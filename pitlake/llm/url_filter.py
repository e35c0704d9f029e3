"""Judging URLs by many pattern rules, of which each URL runs only a few."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule tables up to this many rows are sent to every executor; larger ones are shuffled.
BROADCAST_RULES = 100_000
ANY = "*"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rule: str) -> tuple[str, list[str]]:
    """Pattern and literal tokens of a ``host/path`` rule, which fits the host and its subdomains."""
    host, _, path = rule.partition("/")
    # A path may go on after its last token, so only tokens that end inside the rule are sure to be in the URL.
    tokens = re.findall("[a-z0-9]+", host.lower()) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    return f"^([^/]*[.])?{re.escape(host.lower())}/{re.escape(path)}", tokens


def word_rule(words: str) -> tuple[str, list[str]]:
    """Pattern and literal tokens of a rule that fits whole words, such as ``spam-farm``, anywhere in host or path."""
    return f"(?i)(^|[^a-z0-9]){re.escape(words)}([^a-z0-9]|$)", re.findall("[a-z0-9]+", words.lower())


def judge_urls(spark: SparkSession, pages: DataFrame, sites: Sequence[tuple[str, str]], words: Sequence[str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for the URL of every page.

    ``sites`` holds (``host/path``, ``allow`` or ``block``); of the site rules
    that fit, the longest decides and is named in ``rule``.  Otherwise a URL that
    fits any of the blocked ``words`` is blocked, and all others are allowed.

    Each rule is indexed by the one of its literal tokens that the fewest URLs
    have.  The distinct tokens of a URL fetch candidate rules, and only these run
    their pattern.  Rules without a literal token are candidates for all URLs.
    ``pages`` needs ``page_id, url``; null URLs and those without ``://`` have an
    empty host and path, which no rule fits.  Repeated rows are judged alike.
    """
    rules = [(rule, verdict, *site_rule(rule), len(rule)) for rule, verdict in sites]
    rules += [(w, "block", *word_rule(w), -1) for w in words]
    table = spark.createDataFrame(rules, "name string, says string, pattern string, tokens array<string>, length int")
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    address = F.concat("host", "path")
    tokens = F.array_union(F.array(F.lit(ANY)), F.split(F.lower(address), "[^a-z0-9]+"))
    literal = table.select(F.explode(F.array_distinct(F.flatten(F.array("tokens")))).alias("token")).distinct()
    if len(rules) <= BROADCAST_RULES:
        literal = F.broadcast(literal)
    seen = parts.select(F.explode(tokens).alias("token")).join(literal, "token").groupBy("token").count()
    each = table.select("name", F.explode_outer("tokens").alias("token")).join(seen, "token", "left")
    rarest = each.groupBy("name").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("by"))
    index = table.join(rarest, "name").select(F.coalesce("by", F.lit(ANY)).alias("token"), "name", "says", "pattern", "length")
    if len(rules) <= BROADCAST_RULES:
        index = F.broadcast(index)
    # Equal hosts and paths are judged once.
    judged = (
        parts.groupBy("host", "path").agg(F.lit(1)).select("host", "path", F.explode(tokens).alias("token"))
        .join(index, "token").where(F.expr("concat(host, path) rlike pattern"))
        .groupBy("host", "path").agg(F.max(F.struct("length", "name", "says")).alias("best"))
        .select(F.col("host").alias("h"), F.col("path").alias("p"), "best")
    )
    return parts.join(judged, (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")), "left").select(
        "page_id", "host", "path", F.when(F.col("best.length") >= 0, F.col("best.name")).alias("rule"),
        F.coalesce("best.says", F.lit("allow")).alias("verdict"))
