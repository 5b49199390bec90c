"""Columns whose names operators use themselves pass through unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keelson.llm import mixing, repeated_passages, url_lists

NAMES = ["_first", "_last", "_places", "_spans", "_span", "_size", "_doc_id", "size", "begin", "best", "slot", "set_aside", "toxic", "labels", "n", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents with a passage that they share.
    passage = " ".join(f"w{k}" for k in range(30))
    rows = [(k, f"own{k} {passage}", f"s{k % 2}", 100) for k in range(40)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    return frame.select(*[F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in NAMES], "*")


def _unchanged(frame, key):
    rows = frame.select(key, *[f"`{name}`" for name in NAMES]).collect()
    return bool(rows) and all(list(row[1:]) == [f"{name} {row[0]}" for name in NAMES] for row in rows)


def test_repeated_passages(docs):
    got = repeated_passages.without_repeats(docs.withColumn("n_words", F.lit("old")))
    assert got.columns == [*docs.columns, "n_words", "n_removed"] and _unchanged(got, "doc_id")
    assert got.agg(F.sum("n_removed")).first()[0] == 39 * 30


def test_mixed_documents(docs):
    got = mixing.mixed_documents(docs)
    assert got.columns == docs.columns and _unchanged(got, "doc_id")


def test_judged_urls(spark, docs):
    pages = docs.withColumn("url", F.concat(F.lit("http://a.net/"), "doc_id")).withColumn("rule", F.lit("old"))
    got = url_lists.judge_urls(pages, spark.createDataFrame(url_lists.RULES, "verdict string, host string, path string"))
    assert _unchanged(got, "doc_id") and {r.rule for r in got.collect()} == {"net/"}
