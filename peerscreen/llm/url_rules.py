"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains when the URL's path starts with the rule's; the longest fitting rule
decides.  Every URL is expanded into its host's endings joined with its path's
beginnings up to each slash, no deeper than any rule goes.  Expressions meet
rules in an equi-join on a short hash prefix; full digests, and the rest of the
path, then confirm the match.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to a slash, question mark or hash, lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.translate(path, "/", ""))


def _up_to_last_slash(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _hashed(df: DataFrame) -> DataFrame:
    digest = F.sha2(F.concat("ending", F.lit("\n"), "beginning"), 256)
    return df.withColumn("digest", digest).withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule (host and path of the deciding rule, or null) and verdict.

    ``rules`` holds host, path and verdict.  Null URLs and URLs without
    ``://`` have an empty host and path, which no rule fits.  Every row of
    ``pages`` gets one row; of rules equally long, the one with the longer
    host decides, then ``block`` before ``allow``.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    rules = rules.filter("rule_host <> ''")
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(_slashes(F.col("rule_path")))).first()
    labels, folders = depth[0] or 0, depth[1] or 0
    keyed = _hashed(rules.withColumn("ending", F.col("rule_host")).withColumn("beginning", _up_to_last_slash(F.col("rule_path"))))

    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    endings = F.expr(f"array_distinct(transform(sequence(1, {max(1, labels)}), n -> substring_index(host, '.', -n)))")
    parts_of_path = f"sequence(0, least({folders}, length(path) - length(replace(path, '/', ''))))"
    beginnings = F.expr(f"transform({parts_of_path}, n -> if(n > 0, concat(substring_index(path, '/', n), '/'), ''))")
    spread = parts.select("host", "path").filter("host <> ''").distinct().withColumn("ending", F.explode(endings))
    spread = _hashed(spread.withColumn("beginning", F.explode(beginnings)))

    fits = spread.join(keyed.drop("ending", "beginning").withColumnRenamed("digest", "rule_digest"), "short")
    fits = fits.filter((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    precedence = F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), "verdict")
    decided = fits.groupBy("host", "path").agg(
        F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), "verdict"), precedence).alias("decision")
    )
    return parts.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", "decision.rule", F.coalesce("decision.verdict", F.lit(otherwise)).alias("verdict")
    )
