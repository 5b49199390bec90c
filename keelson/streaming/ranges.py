"""A cursor-driven stream over aligned id ranges of a table.

The stream's offset is the next id to read. Its source hands out only the bounds of
the ids that are new, whole ranges of ``step`` ids aligned at multiples of ``step``.
Each micro-batch then reads the table itself between its bounds, with a filter that
reaches the scan, so as many tasks read as the table has splits. The checkpoint
records the committed offset: a restart resumes after the last committed range, and
later, larger ids arrive as new batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from keelson.operators.incremental import global_rank


class IdBounds(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class IdBoundsReader(DataSourceStreamReader):
    """Offsets are ``{"next": id}``: every id below it has been read. A batch ends at the next stop."""

    def __init__(self, options):
        self.first, self.stops = int(options["first"]), json.loads(options["stops"])
        self.next = self.first

    def initialOffset(self) -> dict:
        return {"next": self.first}

    def latestOffset(self) -> dict:
        return {"next": next((stop for stop in self.stops if stop > self.next), self.next)}

    def partitions(self, start: dict, end: dict):
        self.next = max(self.next, end["next"])  # a restarted stream first plans its last batch again
        return [IdBounds(start["next"], end["next"])]

    def read(self, partition: IdBounds):
        yield (partition.lo, partition.hi)

    def commit(self, end: dict) -> None:
        return None


class IdBoundsSource(DataSource):
    """``spark.readStream.format("id_bounds")``: one row per batch with the ids it covers, ``lo <= id < hi``.

    Options: ``first`` (where a new stream starts) and ``stops`` (a JSON list of the ids before
    which batches end, ascending), all multiples of the range size.
    """

    @classmethod
    def name(cls) -> str:
        return "id_bounds"

    def schema(self) -> str:
        return "lo bigint, hi bigint"

    def streamReader(self, schema):
        return IdBoundsReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source; its classes travel to Python workers by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(IdBoundsSource)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def stream_ranges(
    rows: DataFrame,
    columns: list[str],
    work: str,
    step: int = 1000,
    id_column: str = "row_id",
    ranges_per_batch: int = 10_000,
    most_batches: int | None = None,
) -> DataFrame:
    """Copy every id range of ``rows`` available now to ``<work>/out``, resuming from ``<work>/checkpoint``.

    A batch covers at most ``ranges_per_batch`` ranges that hold rows. The run ends after
    ``most_batches`` new batches, if given, and the next one goes on from there.

    Returns all rows copied so far: the id, ``range_lo`` (where its range starts) and
    ``columns``. A batch that runs again after a failure replaces its own folder.
    """
    spark, work, key = rows.sparkSession, work.rstrip("/"), F.col(id_column)
    chosen = rows.select(id_column, (key - F.pmod(key, F.lit(step))).alias("range_lo"), *columns)
    held = chosen.select("range_lo").where(key.isNotNull()).distinct()
    first = held.agg(F.min("range_lo")).first()[0]
    if first is None:
        return chosen
    ranked = global_rank(held, [F.col("range_lo")])
    last_of_batch = (F.col("rank") % ranges_per_batch == 0) | (F.col("range_lo") == held.agg(F.max("range_lo")).scalar())
    stops = sorted(row[0] + step for row in ranked.where(last_of_batch).select("range_lo").collect())  # one per batch
    if most_batches is not None:
        copied = spark.read.parquet(f"{work}/out").agg(F.max("range_lo")).first()[0] if _exists(spark, f"{work}/out") else None
        stops = [stop for stop in stops if copied is None or stop > copied + step][:most_batches]

    def copy_range(bounds: DataFrame, batch_id: int) -> None:
        for lo, hi in bounds.collect():  # one row per batch
            new = chosen.filter((key >= lo) & (key < hi))
            new.write.mode("overwrite").parquet(f"{work}/out/batch={batch_id}")

    register(spark)
    q = (
        spark.readStream.format("id_bounds")
        .option("first", str(first))
        .option("stops", json.dumps(stops))
        .load()
        .writeStream.foreachBatch(copy_range)
        .option("checkpointLocation", f"{work}/checkpoint")
        .start()
    )
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(f"{work}/out").drop("batch")
