"""URL filtering by host and path rules: expanded expressions, short hash prefixes, full digests, longest rule."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of a digest that the join compares; the rest is compared with each pair that it finds.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url",
               default_verdict: str = DEFAULT_VERDICT) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` by the longest rule that fits its URL.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest host and path together win, then the longer host, then the smaller verdict. Without a
    fitting rule ``rule`` is NULL and the verdict is the default one, as for NULL URLs and those without ``://``.

    Each different host and path start is expanded into its host suffixes and path prefixes, of just the lengths that
    rules have, and their digests are joined by a short prefix before the full digests are compared. Input rows are
    all kept, repeated ones too; columns of ``pages`` that have one of the four new names are replaced.
    """
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))).first()
    labels, lengths = sorted(shape[0]), sorted(shape[1])
    longest = max(lengths, default=0)
    digest = F.sha2(F.concat("suffix", F.lit(" "), "prefix"), 256)

    def hashed(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))

    judged = pages.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))}).drop("rule", "verdict")
    urls = judged.select("host", F.substring("path", 1, longest).alias("start")).distinct()
    parts = F.split("host", r"\.")
    suffixes = F.filter(F.array(*(
        F.when(F.size(parts) >= n, F.array_join(F.slice(parts, -n, n), ".")) for n in labels)), F.isnotnull)
    prefixes = F.filter(F.array(*(
        F.when(F.length("start") >= n, F.substring("start", 1, n)) for n in lengths)), F.isnotnull)
    expressions = hashed(urls.withColumn("suffix", F.explode(suffixes.cast("array<string>")))
                         .withColumn("prefix", F.explode(prefixes.cast("array<string>"))))
    listed = hashed(rules.select(F.col("host").alias("suffix"), F.col("path").alias("prefix"), "verdict")).select(
        "short", F.col("digest").alias("full"), "verdict", F.concat("suffix", "prefix").alias("rule"),
        F.length("suffix").alias("host_length"))
    best = F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), -F.col("host_length"), "verdict"))
    found = (expressions.join(listed, "short").filter("digest = full")
             .groupBy(F.col("host").alias("of_host"), F.col("start").alias("of_start")).agg(best.alias("best")))
    same = (judged["host"] == found["of_host"]) & (F.substring(judged["path"], 1, longest) == found["of_start"])
    return judged.join(found, same, "left").select(
        *(judged[c] for c in judged.columns), found["best"]["rule"].alias("rule"),
        F.coalesce(found["best"]["verdict"], F.lit(default_verdict)).alias("verdict"))
