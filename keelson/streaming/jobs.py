"""Streaming jobs over the input tables, each run until caught up.

Each job keeps its progress in a fresh folder under the session's shared
checkpoint directory and returns what it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.plans.replication import REPLICA_COLUMNS
from keelson.streaming.files import landed_row_stream, stream_new_files
from keelson.streaming.ranges import stream_ranges
from keelson.streaming.replication import replicate_stream
from keelson.tables import table, work_dir

#: Size of a batch of change files. Each batch has a fixed cost, so small files are taken together.
BATCH_BYTES = 512 * 1024 * 1024


def change_stream_replication(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed replicated as a stream; final rows equal the batch replica."""
    path = f"{folder.rstrip('/')}/change_log.parquet"
    schema = table(spark, folder, "change_log").schema
    handler = replicate_stream(spark, path, schema, work_dir(spark, "change-stream"), max_bytes_per_trigger=BATCH_BYTES)
    return handler.replica(spark).select(*REPLICA_COLUMNS)


def cursor_range_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows read as a stream of aligned 1,000-id ranges."""
    out = stream_ranges(table(spark, folder, "source_rows"), ["updated_at"], work_dir(spark, "id-ranges"))
    return out.select("row_id", "range_lo", "updated_at")


def landed_file_counts(spark: SparkSession, landing: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Records per CSV file landed as a row under ``landing``, with its id as the parent folder in its path."""
    out = stream_new_files(landed_row_stream(spark, landing, max_files_per_trigger), work_dir(spark, "landed-files"))
    file_id = F.regexp_extract(F.col("path"), "/([0-9]+)/[^/]*$", 1).cast("bigint")
    return out.select(file_id.alias("file_id"), "table_name", "records")
