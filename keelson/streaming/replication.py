"""Streaming replication of a change feed, resumable after any stop.

The stream's state is the change summary of :mod:`keelson.operators.changes`
(one row per key, partial key and table). Each micro-batch adds the summary of its own
valid changes to the stored ones, after its invalid rows, and reads none of them; the
replica is read from all summaries together (:mod:`keelson.sources.replica`).

Summaries merge by ``max``, so re-running a batch after a failure, or receiving a change
twice, changes nothing. Progress itself lives in the stream's checkpoint location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keelson.operators import changes as C
from keelson.sources.replica import saved_state, sync_step

SUMMARY_KEY = ("source_table", "record_id", "line_no", "_level")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


class ChangeStreamReplicator:
    """``foreachBatch`` handler that folds each batch into the replica.

    ``work`` is a folder in shared storage that this replicator owns.
    """

    def __init__(self, work: str):
        self.state = f"{work.rstrip('/')}/state"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        summary, rejected = C.summarize_changes(C.valid_changes(batch)), C.rejected_changes(batch)
        sync_step(self.state, summary, SUMMARY_KEY, rejects=rejected, combine=C.merge_summaries)

    def replica(self, spark: SparkSession) -> DataFrame:
        """The replica after the last finished batch."""
        summary = saved_state(spark, self.state, C.merge_summaries).replica
        if summary is None:
            raise ValueError("no batch has finished yet")
        return C.replica_from_summary(summary)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Invalid rows of all batches, each delivery id once."""
        return spark.read.parquet(f"{self.state}/run-*/rejects").dropDuplicates(["change_id"])


def replicate_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    work: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> ChangeStreamReplicator:
    """Replicate the Parquet change files available in ``source``, then stop.

    ``source`` is a folder that change files land in (a single file is read
    as the only file of its folder).

    Runs with ``availableNow``: every file present at start is processed, in
    batches of at most ``max_files_per_trigger`` files or, where that is not given,
    about ``max_bytes_per_trigger`` bytes, and the stream ends.
    Calling it again with the same ``work`` folder resumes after the last
    finished batch, so files that arrived since are applied exactly once.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    fs, p = _fs(spark, source)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        reader = reader.option("pathGlobFilter", p.getName())
        source = p.getParent().toString()
    handler = ChangeStreamReplicator(work)
    q = (
        reader.parquet(source)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return handler
