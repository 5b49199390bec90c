"""Streams stopped and restarted between batches end with the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F, Window

from keelson.operators import changes as C
from keelson.plans import replication as R
from keelson.sources.replica import saved_state
from keelson.streaming import jobs
from keelson.streaming.ranges import stream_ranges
from keelson.streaming.replication import replicate_stream
from keelson.tables import table
from tests.compare import canonical


def _split_by_arrival(spark, folder, out, parts):
    log = table(spark, folder, "change_log")
    ranked = log.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "change_id")))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{out}/part-{p:03d}")
    return log.schema


def test_change_stream_restart_equals_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-stream-")
    staged, source, work = f"{root}/staged", f"{root}/source", f"{root}/work"
    schema = _split_by_arrival(spark, sf001, staged, 5)
    os.makedirs(source)
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(staged) for f in fs if f.endswith(".parquet")
    )
    for i, f in enumerate(files[:2]):
        os.link(f, f"{source}/{i:03d}.parquet")
    replicate_stream(spark, source, schema, work, max_files_per_trigger=1)
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{source}/{i:03d}.parquet")
    # A redelivered file: the same changes arriving twice.
    os.link(files[0], f"{source}/{len(files):03d}.parquet")
    handler = replicate_stream(spark, source, schema, work, max_files_per_trigger=2)
    got = canonical([r.asDict() for r in handler.replica(spark).collect()], R.REPLICA_COLUMNS)
    want = canonical([r.asDict() for r in R.change_feed_replication(spark, sf001).collect()], R.REPLICA_COLUMNS)
    assert got == want
    assert handler.rejects(spark).count() == C.rejected_changes(table(spark, sf001, "change_log")).count()


def test_rerunning_a_batch_changes_nothing(spark, sf001):
    from keelson.streaming.replication import ChangeStreamReplicator

    work = tempfile.mkdtemp(prefix="keelson-rerun-")
    log = table(spark, sf001, "change_log")
    h = ChangeStreamReplicator(work)
    h(log.filter("seq % 2 = 0"), 0)
    h(log.filter("seq % 2 <> 0 OR seq IS NULL"), 1)
    first = canonical([r.asDict() for r in h.replica(spark).collect()], R.REPLICA_COLUMNS)
    h(log.filter("seq % 2 <> 0 OR seq IS NULL"), 1)
    again = canonical([r.asDict() for r in h.replica(spark).collect()], R.REPLICA_COLUMNS)
    want = canonical([r.asDict() for r in R.change_feed_replication(spark, sf001).collect()], R.REPLICA_COLUMNS)
    assert first == again == want
    h(log.limit(0), 2)
    h(log.limit(0), 3)
    assert [part.n_rows for part in saved_state(spark, h.state).parts[-2:]] == [0, 0]  # a batch writes its own changes only
    assert canonical([r.asDict() for r in h.replica(spark).collect()], R.REPLICA_COLUMNS) == want


def test_range_stream_resumes_without_loss_or_repeat(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-ranges-")
    rows = table(spark, sf001, "source_rows").select("row_id", "updated_at")
    cut = rows.approxQuantile("row_id", [0.5], 0.0)[0]
    src = f"{root}/src"
    # Files in no order of ids: every file spans all ranges.
    rows.filter(F.col("row_id") <= cut).repartition(4).write.parquet(src)
    first = stream_ranges(spark.read.parquet(src), ["updated_at"], f"{root}/work")
    n_first = first.count()
    # New rows with larger ids arrive after the stop; every row must appear exactly once.
    high = rows.filter(F.col("row_id") > cut).withColumn("row_id", F.col("row_id") + F.lit(10**13))
    high.repartition(4).write.mode("append").parquet(src)
    out = stream_ranges(spark.read.parquet(src), ["updated_at"], f"{root}/work")
    assert len(os.listdir(f"{root}/work/out")) == 2
    assert n_first > 0
    assert out.count() == rows.count() == out.select("row_id").distinct().count()
    assert out.filter(F.col("range_lo") != F.floor(F.col("row_id") / 1000) * 1000).count() == 0


def test_small_change_files_share_a_batch(spark, monkeypatch):
    folder, work = tempfile.mkdtemp(prefix="keelson-small-files-"), tempfile.mkdtemp(prefix="keelson-shared-batch-")
    log = "change_id long, source_table string, record_id long, line_no int, op string, seq long, name string, status string, amount decimal(18,2), quantity int, updated_at timestamp, attrs string, set_cols array<string>"
    for k in range(5):
        row = (k, "accounts", k % 2, None, "upsert", k, f"name {k}", None, None, None, None, None, None)
        spark.createDataFrame([row], log).coalesce(1).write.mode("append").parquet(f"{folder}/change_log.parquet")
    monkeypatch.setattr(jobs, "work_dir", lambda *_: work)
    replica = jobs.change_stream_replication(spark, folder)
    assert sorted((r.record_id, r.name) for r in replica.collect()) == [(0, "name 4"), (1, "name 3")]
    assert saved_state(spark, f"{work}/state").run == 1
    # A stream with a small bound takes the same files in several batches.
    handler = replicate_stream(spark, f"{folder}/change_log.parquet", table(spark, folder, "change_log").schema, f"{work}/bounded", max_bytes_per_trigger=1)
    assert sorted((r.record_id, r.name) for r in handler.replica(spark).collect()) == [(0, "name 4"), (1, "name 3")]
    assert saved_state(spark, handler.state).run == 5
