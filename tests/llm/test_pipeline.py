"""The corpus pipeline's stages on small documents that the test builds."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents, some with insults, some near copies, some sharing a passage."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(400)
    texts = [text(120) for _ in range(100)] + [f"{text(40)} fool crook villain fool {text(20)}" for _ in range(60)]
    texts += [f"{text(50)} {passage} {text(50)}" for _ in range(10)] + [base, f"{base} end", base, None, ""]
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), f"kept {k}") for k, t in enumerate(texts)]
    root = tempfile.mkdtemp(prefix="keelson-corpus-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic string").write.parquet(f"{root}/documents.parquet")
    labels = [(k, 1, int(100 <= k < 160)) for k in range(len(texts)) if k % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_take_out_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.reject_toxic(spark, docs, folder)
    assert sorted(r.doc_id for r in clean.collect()) == [*range(100), *range(160, 175)]
    single = corpus_pipeline.one_of_near_duplicates(spark, clean, folder)
    assert sorted(r.doc_id for r in single.where("doc_id >= 170").collect()) == [170, 173]
    cut = corpus_pipeline.cut_repeated_passages(spark, single, folder)
    sizes = {r.doc_id: r.n for r in cut.select("doc_id", F.size(F.split("text", " ")).alias("n")).collect()}
    assert sizes[160] == 160 and all(sizes[k] == 100 for k in range(161, 170)) and sizes[0] == 120
    assert clean.columns == single.columns == cut.columns == docs.columns
    assert all(r.toxic == f"kept {r.doc_id}" and r.n_chars == len(r.text or "") for r in cut.collect())


def test_the_whole_pipeline_packs_full_sequences(spark, folder):
    assert os.environ["TOKENIZER_DIR"]
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in ends) and sum(r.n for r in ends) > 0.8 * 2048 * len(ends)
