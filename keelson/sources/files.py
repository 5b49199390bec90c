"""Reading and writing files and databases with Spark's own readers.

* :func:`read_csv` reads header CSV files as text and types chosen columns.
* :func:`read_csv_tables` reads every CSV under a prefix with its own header and
  names each table after its file.
* :func:`read_new_files` lists binary files with a suffix modified after a
  cursor (file-metadata pruning, no content read until used).
* :func:`read_jdbc` reads a database table in parallel ranges, optionally
  after a cursor, with a fetch size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.operators import schema as S
from keelson.sources import csv_text as CSV
from keelson.sources.csv_files import csv_records


def read_csv(spark: SparkSession, path: str, columns: Sequence[str], spec: S.TableSpec | None = None) -> DataFrame:
    """Header CSV files: the named columns read as text (missing ones NULL), then typed by ``spec``.

    Columns are picked by each file's own header, so files may order them
    differently. Empty cells are NULL. Large files are read by several tasks, also where
    quoted cells span lines (:mod:`keelson.sources.csv_files`).
    """
    cells = csv_records(spark, path, columns=columns)
    text = cells.select(*[F.nullif(F.col("cells")[k], F.lit("")).alias(c) for k, c in enumerate(columns)])
    return S.conform(text, spec) if spec is not None else text


def read_csv_tables(spark: SparkSession, prefix: str, suffix_glob: str = "*.[cC][sS][vV]") -> DataFrame:
    """Every CSV file under ``prefix`` as data records: ``path``, ``table_name``, ``line``, ``header``, ``cells``.

    Files with different headers share one scan; select cells by name with
    :func:`keelson.sources.csv_text.cell`.
    """
    path = F.url_decode(F.replace(F.col("path"), F.lit("+"), F.lit("%2B")))
    records = csv_records(spark, prefix, suffix_glob).withColumn("path", path)
    return records.select("path", CSV.table_name_of(F.col("path")).alias("table_name"), F.col("line").cast("int"), "header", "cells")


def read_new_files(spark: SparkSession, prefix: str, suffix: str, since: str | None = None) -> DataFrame:
    """Binary files under ``prefix`` whose name ends with ``suffix``, modified strictly after ``since``.

    ``path, modified_at, length, content``; the suffix match is case-sensitive.
    ``modifiedAfter`` prunes on file metadata before any content is read.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", True)
    if since is not None and spark.conf.get("spark.sql.session.timeZone") in ("UTC", "Etc/UTC", "Z"):
        # The listing filter reads its bound in the session zone; prune only when that zone is UTC.
        reader = reader.option("modifiedAfter", since.replace("Z", "")[:19])
    df = reader.load(prefix).select(
        "path", F.col("modificationTime").alias("modified_at"), "length", "content"
    )
    if since is not None:
        df = df.filter(F.col("modified_at") > F.to_timestamp(F.lit(since)))
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
    since_column: str | None = None,
    since=None,
    fetch_size: int = 5000,
    properties: dict | None = None,
) -> DataFrame:
    """A database table read in ``partitions`` parallel id ranges, optionally after a cursor.

    The cursor predicate is a DataFrame filter, which Spark pushes into each
    range's SQL; ``fetch_size`` bounds rows per round trip.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_column is not None and lower is not None and upper is not None:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    df = reader.load()
    if since_column is not None and since is not None:
        df = df.filter(F.col(since_column) > F.lit(since))
    return df
