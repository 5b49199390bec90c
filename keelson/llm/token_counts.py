"""Token counts of whole texts under a byte-level tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.encoding import balanced_batches, text_encoder
from keelson.tables import table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row's whole ``text``.

    Counts what the tokenizer gives without begin, end or padding tokens; special
    strings inside a text are handled as the tokenizer does by default. A NULL text
    counts as empty, repeated rows are counted each, and an empty table gives no
    rows. ``tokenizer`` is the path of a byte-level tokenizer file that every worker
    can open. Only lengths leave the workers; texts go to the tokenizer in batches
    of equal size, very long ones in several parts.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            counts = [0] * batch.num_rows
            for parts in balanced_batches(text.as_py() for text in batch.column(2)):
                for row, part in parts:
                    counts[row] += len(encoder.ids(part))
            columns = [batch.column(0), batch.column(1), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    ).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = token_counts(table(spark, folder, "documents"), tokenizer or tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
