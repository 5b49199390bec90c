"""Processing files as they land in a folder, each exactly once.

Spark's file stream source lists the folder, takes new files oldest first,
at most ``max_files_per_trigger`` per batch, and records every processed file
in its checkpoint; the Parquet file sink commits each batch's output
atomically with it. A restart therefore never processes a file again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.sources import csv_text as CSV

# Glob for file names ending in .csv, in any letter case.
CSV_GLOB = "*.[cC][sS][vV]"


def landed_csv_stream(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of whole CSV files: ``path``, ``modified_at`` and ``content``."""
    return (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", CSV_GLOB)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("content"),
        )
    )


def landed_row_stream(spark: SparkSession, landing: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of landed files kept as rows of Parquet files: ``path``, ``modified_at`` and ``content``.

    Unlike a folder of real files, this also carries empty files and names that
    start with ``_`` or ``.``, which Spark's file listing leaves out.
    """
    return (
        spark.readStream.schema("path string, modified_at timestamp, content string")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
        .filter(CSV.is_csv_path(F.col("path")))
    )


def file_record_counts(files: DataFrame) -> DataFrame:
    """Per file: its table (name before the last ``_``) and number of data records."""
    return files.select(
        "path",
        "modified_at",
        CSV.table_name_of(F.col("path")).alias("table_name"),
        CSV.record_count(F.col("content")).alias("records"),
    )


def stream_new_files(files: DataFrame, work: str) -> DataFrame:
    """Count the records of every CSV file that a stream of files holds so far, resuming after earlier runs.

    Output rows are appended to ``<work>/out`` by the exactly-once file sink;
    progress is kept in ``<work>/checkpoint``. Returns everything processed.
    """
    work = work.rstrip("/")
    q = (
        file_record_counts(files)
        .writeStream.format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return files.sparkSession.read.parquet(f"{work}/out")
