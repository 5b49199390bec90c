"""Judging URLs by lists of hosts and paths to block or allow.

A rule names a host, with all its subdomains, and the start of a path. Each URL is
broken into the few canonical keys (host suffix plus path start) that a rule for it
could have. A blocked Bloom filter of the listed keys drops almost all of them, and
an exact join with the list removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import brought_back, set_aside
from keelson.tables import table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z in lower case) and ``path`` of ``url``; both are empty without a ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return urls.withColumn("host", F.translate(part(1), UPPER, LOWER)).withColumn("path", part(2))


def bloom_words(keys: DataFrame, most_bytes: int = 1 << 26) -> np.ndarray:
    """Blocked Bloom filter of the hashes in ``keys.hash``: five bits within one 64-bit word each.

    The filter takes about 16 bits per key and never more than ``most_bytes``; a
    longer list makes it pass more keys on to the exact join.
    """
    count = max(1, keys.count())
    words = min(most_bytes // 8, 1 << (count // 4).bit_length())
    bits = F.lit(0).cast("long")
    for k in range(5):
        bits = bits.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {6 * k}) & 63 AS int))"))
    rows = keys.groupBy(F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(words - 1)).alias("word")).agg(F.bit_or(bits).alias("bits"))
    out = np.zeros(words, np.uint64)
    for row in rows.toLocalIterator():
        out[row["word"]] = np.int64(row["bits"]).view(np.uint64)
    return out


def listed(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each hash; never false for a listed one."""
    h, one = hashes.astype(np.int64).view(np.uint64), np.uint64(1)
    bits = np.zeros(len(h), np.uint64)
    for k in range(5):
        bits |= one << ((h >> np.uint64(6 * k)) & np.uint64(63))
    return words[(h >> np.uint64(32)) & np.uint64(len(words) - 1)] & bits == bits


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, in place of columns with these names.

    ``rules`` has ``verdict``, ``host`` and ``path``, canonical and without repeats.
    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    The longest rule wins (host and path together, then the longer host). URLs that
    no rule fits, NULL and malformed ones get no rule and the verdict ``otherwise``.
    """
    spark = pages.sparkSession
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("verdict").alias("listed_verdict"), F.length("host").alias("host_length"))
    words = spark.sparkContext.broadcast(bloom_words(rules.select(F.xxhash64("rule", "host_length").alias("hash"))))
    shapes = rules.select(
        (F.length("rule") - F.col("host_length")).alias("path_length"), F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels")
    )
    path_lengths = F.array(*[F.lit(row[0]) for row in shapes.select("path_length").distinct().collect()] or [F.lit(0)])
    most_labels = shapes.agg(F.max("labels")).first()[0] or 0

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        return pd.Series(listed(words.value, hashes.to_numpy()))

    urls = with_host_and_path(pages.select("url").distinct()).where("host <> ''")
    labels = F.split("host", r"\.")
    suffixes = urls.select("url", "path", F.explode(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels)))).alias("n"), labels.alias("labels"))
    keys = (
        suffixes.select("url", "path", F.array_join(F.expr("slice(labels, -n, n)"), ".").alias("suffix"), F.explode(path_lengths).alias("length"))
        .where(F.length("path") >= F.col("length"))
        .select("url", F.concat("suffix", F.expr("left(path, length)")).alias("rule"), F.length("suffix").alias("host_length"))
    )
    possible = keys.where(may_be_listed(F.xxhash64("rule", "host_length")))
    exact = possible.join(rules, ["rule", "host_length"])
    longest = exact.groupBy("url").agg(F.max(F.struct(F.length("rule"), "host_length", "rule", "listed_verdict")).alias("best"))
    columns = [c for c in pages.columns if c not in ("url", "host", "path", "rule", "verdict")]
    judged = (
        with_host_and_path(set_aside(pages.select("url", *[f"`{c}`" for c in columns]), ["url"]))
        .join(longest, "url", "left")
        .withColumn("rule", F.col("best.rule"))
        .withColumn("verdict", F.coalesce("best.listed_verdict", F.lit(otherwise)))
    )
    return judged.select(*brought_back(judged, [c for c in pages.columns if c in ("url", *columns)], ["url"]), "host", "path", "rule", "verdict")


def page_verdicts(spark: SparkSession, folder: str, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict of the host and path rules for the URL of every crawled page."""
    listed_rules = spark.createDataFrame(rules, "verdict string, host string, path string")
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, listed_rules).select("page_id", "host", "path", "rule", "verdict")
