"""Address filters: written rules first, then a listing held as a cascade of Bloom filters.

A Bloom filter never misses a listed key but wrongly admits some others. Since
all keys of the corpus are known, those wrong ones can be found and stored in a
second filter, whose own errors among the listed keys go into a third, and so
on until a level has none. Asked in turn, the levels answer exactly for every
key of the corpus, at a few bits per listed key, and pages need no join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bloom import MAX_FILTER_BYTES, filter_bits, holds, make_filter
from eventlens.llm.store import saved, table

#: Verdict, host and path of each rule: it fits the host and its subdomains where the path starts with the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Runs of three equal symbols that mark a page as junk.
JUNK_RUN = r"([%$&*#])\1\1"
JUNK_RUNS = 20


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty if the url is null or has no ``://``."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as host and path in one text, and its verdict; both null if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def build_cascade(keys: DataFrame) -> list[tuple[DataFrame, int]]:
    """Filter and size in bits of each level, from a table of distinct ``key`` and ``listed``."""
    levels: list[tuple[DataFrame, int]] = []
    inside, rest = keys.where("listed"), keys.where("not listed")
    while n := inside.count():
        bits = filter_bits(n)
        words = saved(make_filter(inside, bits, len(levels)), "url-filter")
        wrong = saved(rest.where(holds(words, F.col("key"), bits, len(levels))), "url-filter-errors")
        levels.append((words, bits))
        inside, rest = wrong, inside
    return levels


def in_cascade(levels: list[tuple[DataFrame, int]], key: Column) -> Column:
    """Whether a key of the corpus is listed: it is if the first level without it has an even number, counted from 1."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        words, bits = levels[level]
        answer = F.when(holds(words, key, bits, level), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, keys: DataFrame, rules=RULES, max_filter_bytes: int = MAX_FILTER_BYTES) -> DataFrame:
    """page_id, host, path, rule, verdict and listed for every page.

    ``keys`` holds every host and path of the pages once as ``key``, with
    ``listed``. A rule decides where one fits; elsewhere listed pages are blocked.
    """
    url = F.col("url")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.select("*", F.concat("host", "path").alias("key"), rule.alias("rule"), verdict.alias("ruled"))
    # A long listing is split by hash into cascades of a bounded size, each for its own share of the pages.
    parts = filter_bits(keys.where("listed").count()) // (8 * max_filter_bytes) + 1
    part = F.pmod(F.xxhash64("key", F.lit("part")), F.lit(parts))
    judged = reduce(DataFrame.union, [
        judged.where(part == k).withColumn("listed", in_cascade(build_cascade(keys.where(part == k)), F.col("key")))
        if parts > 1 else judged.withColumn("listed", in_cascade(build_cascade(keys), F.col("key"))) for k in range(parts)])
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed")


def junk_addresses(pages: DataFrame) -> DataFrame:
    """Every host and path once as ``key``; listed if one of its pages is full of repeated symbols.

    Pages without a host and path share no address, so that one is never listed.
    """
    junk = F.coalesce(F.regexp_count("html", F.lit(JUNK_RUN)) >= JUNK_RUNS, F.lit(False))
    return pages.groupBy(F.concat(url_host(F.col("url")), url_path(F.col("url"))).alias("key")).agg(
        F.bool_or(junk).alias("listed")).withColumn("listed", F.col("listed") & (F.col("key") != ""))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict on every page's url, by rules and by the listing of junk addresses."""
    pages = table(spark, base, "pages")
    return judge_urls(pages, saved(junk_addresses(pages), "url-keys"))
