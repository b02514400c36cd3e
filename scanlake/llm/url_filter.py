"""Judge urls by a list of (host, path) rules.

A url can be listed under its host, any parent domain and any beginning of its path. A
blocked Bloom filter of the list (a small table of bit blocks) lets few of those keys
through to the exact join with the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanlake.llm.bloom import keep_possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page (page_id, url).

    rules has host, path and verdict. A rule fits its host and all subdomains where the
    url's path starts with the rule's; the longest wins (then the longer host). Without a
    fitting rule, rule is null and the verdict ``unlisted``. Null urls and urls without
    ``://`` have an empty host and path. Rules with a null are left out; of rules that
    repeat a host and path with several verdicts, the last in alphabetical order counts.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    listed = (
        rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
    )
    shape = listed.agg(
        F.count("*").alias("rules"), F.max("host_length").alias("host"), F.collect_set("path_length").alias("paths")
    ).first()
    if not shape.rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    # No rule is longer than the longest host, so only the end of a longer host matters.
    labels = F.split(F.expr(f"right(host, {shape.host + 1})"), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*map(F.lit, sorted(shape.paths))), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(lengths, lambda n: F.concat(h, F.substring(F.col("path"), F.lit(1), n)))))
    keyed = urls.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("rule"))
    possible = keep_possible(keyed, "rule", listed.select("rule"), shape.rules)
    longest = F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best")
    best = possible.join(listed, "rule").groupBy("host", "path").agg(longest)
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict")
    )
