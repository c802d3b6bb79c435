"""Judges URLs by rules on hosts and path prefixes.

Each URL is expanded into the pairs of host suffix and path prefix that a rule could name: suffixes of
as many labels, and prefixes of as many characters, as some rule has. The pairs meet the rules in an
equi-join on a short hash, a full digest confirms each meeting, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The columns of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the
    URL's path starts with the rule's; the longest ``host + path`` wins, then the longer host, then the
    smaller verdict. Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``. A null URL
    or one without ``://`` has an empty host and path. Only the lengths that rules use reach the driver.
    """
    known = rules.where("host IS NOT NULL AND path IS NOT NULL").select(
        _digest(F.col("host"), F.col("path")).alias("digest"),
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        F.col("verdict").alias("ruling"),
    )
    known = known.withColumn("short", F.substring("digest", 1, 8))
    sizes = rules.where("host IS NOT NULL AND path IS NOT NULL").select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("characters")).distinct().collect()
    places = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).distinct()
    if sizes:
        shapes = F.array(*[F.struct(F.lit(s.labels).alias("labels"), F.lit(s.characters).alias("characters")) for s in sizes])
        fits = (F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.characters"))
        asked = places.select("host", "path", F.explode(shapes).alias("shape")).where(fits)
        suffix = F.array_join(F.slice(F.split("host", r"\."), -F.col("shape.labels"), F.col("shape.labels")), ".")
        asked = asked.select("host", "path", _digest(suffix, F.substring("path", F.lit(1), F.col("shape.characters"))).alias("asked"))
    else:
        asked = places.select("host", "path", F.lit(None).cast("string").alias("asked"))
    best = (
        asked.withColumn("short", F.substring("asked", 1, 8))
        .join(known, "short")
        .where("asked = digest")
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.length("rule")).alias("a"), (-F.col("host_length")).alias("b"), F.col("ruling").alias("verdict"), "rule")).alias("best"))
    )
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*own, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).join(best, ["host", "path"], "left")
    return judged.select(*own, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
