"""Preparing a training corpus: drop toxic and repeated text, mix the sources, pack sequences.

``run`` takes the documents through all stages. Each stage is written as Parquet to
the session's shared checkpoint folder and read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.llm import mixing, packing, repeated_passages, simhash, toxicity
from keelson.llm.storage import brought_back, set_aside, stored
from keelson.llm.token_counts import tokenizer_path
from keelson.tables import table

#: Columns of the documents that stages read or change; all others pass through untouched.
USED = ("doc_id", "text", "source", "n_chars")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the limit."""
    judged = toxicity.with_severity(set_aside(docs, USED), table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return judged.where("NOT toxic").select(*brought_back(judged, docs.columns, USED))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = simhash.near_duplicate_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand earlier; those left without words go."""
    cut = repeated_passages.without_repeats(set_aside(docs, USED))
    changed = cut.withColumn("n_chars", repeated_passages.length_if_cut())
    return changed.where("n_words = 0 OR n_removed < n_words").select(*brought_back(changed, docs.columns, USED))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all token pieces in training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
