"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and a path prefix; it fits that host and all its
subdomains.  Every URL is expanded into the host suffixes and path prefixes
that a rule could have, which join the rules on the first 32 bits of their
digests; full digests and the rule's whole path are confirmed afterwards, and
the longest fitting rule wins (on equal length the longer host, then a block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty for null or a text without ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash."""
    return F.regexp_extract(path, "(?s)^(.*/)?", 0)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/")))


def _dots(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit(".")))


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """Adds host, path, rule and verdict to ``pages``, replacing columns of these names.

    ``rules`` has the columns host, path and verdict.  A URL that no rule fits
    gets a null rule and the ``default`` verdict.  Repeated rows stay apart.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rules = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat(F.col("host"), _folder(F.col("path"))), 256).alias("rule_digest"),
        (_dots(F.col("host")) + 1).alias("labels"),
        _slashes(F.col("path")).alias("slashes"),
    )
    # No rule has more labels or slashes than these, so longer expressions cannot match.
    labels, slashes = rules.agg(F.max("labels"), F.max("slashes")).first()
    rules = rules.drop("labels", "slashes").withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))

    host, path = host_and_path(F.col(url_column))
    read = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    suffixes = F.array_distinct(F.array(*(F.substring_index("host", ".", -k) for k in range(1, (labels or 0) + 1)), F.col("host")))
    folders = F.array_compact(
        F.array(
            F.lit(""),
            *(
                F.when(_slashes(F.col("path")) >= k, F.concat(F.substring_index("path", "/", k), F.lit("/")))
                for k in range(1, (slashes or 0) + 1)
            ),
        )
    )
    expressions = (
        read.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), folders.alias("folders"))
        .select("host", "path", "suffix", F.explode("folders").alias("folder"))
        .select("host", "path", F.sha2(F.concat("suffix", "folder"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    fitting = (
        expressions.join(rules, "prefix")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "host_length", "rule_verdict", "rule")).alias("best"))
    )
    return read.join(fitting, ["host", "path"], "left").select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
