"""Allow and block rules on hosts and paths, looked up by hashed URL expressions.

A URL is expanded into expressions, each a suffix of its host with a prefix of its path.
Expressions and rules meet on the first digits of their SHA-256 digests; the whole digest
then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, with A-Z
    in lower case. Empty for null and for URLs without `://`."""
    return F.translate(F.regexp_extract(_rest(url), r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or the end."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def expressions(host: Column, path: Column, labels: list[int], path_lengths: list[int]) -> Column:
    """Every suffix of the host that has one of the given numbers of dot-separated labels, joined
    with every prefix of the path that has one of the given lengths."""
    hosts = F.array_compact(F.array(*[F.when(F.size(F.split(host, r"\.")) >= n, F.substring_index(host, ".", -n)) for n in labels]))
    fitting = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    return F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, 1, n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow") -> DataFrame:
    """key, host, path, rule and verdict of every page.

    `rules` has action (allow or block), host and path, which begins with `/`. A rule fits
    its host and all subdomains if the URL's path starts with the rule's. The longest rule
    wins, then the one with the longer host; if one rule both allows and blocks, it blocks.
    Without a fitting rule the verdict is `otherwise`. Each distinct host and path is looked
    up once. Spark broadcasts the rules only if they are small, and else shuffles both sides.
    """
    listed = rules.groupBy("host", "path").agg(F.max("action").alias("verdict"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)  # at most as many as the longest path has characters
    labels = sorted(r[0] for r in rules.where("host IS NOT NULL").select(F.size(F.split("host", r"\."))).distinct().collect())  # likewise
    rule = F.concat("host", "path")
    listed = listed.select(rule.alias("rule"), F.length("host").alias("host_length"), "verdict", F.sha2(rule, 256).alias("rule_digest"))
    listed = listed.dropna().withColumn("start", F.substring("rule_digest", 1, PREFIX_DIGITS))
    url_ = F.col(f"`{url}`")
    rows = pages.select(F.col(f"`{key}`").alias("key"), host_of(F.coalesce(url_, F.lit(""))).alias("host"), path_of(F.coalesce(url_, F.lit(""))).alias("path"))
    if not lengths or not labels:
        return rows.select(F.col("key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    asked = rows.select("host", "path").distinct()
    asked = asked.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), labels, lengths)).alias("expression"))
    asked = asked.select("host", "path", F.sha2("expression", 256).alias("digest")).withColumn("start", F.substring("digest", 1, PREFIX_DIGITS))
    hits = asked.join(listed, "start").where(F.col("digest") == F.col("rule_digest"))
    best = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best"))
    return rows.join(best, ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
