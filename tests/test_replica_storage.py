"""Stored replicas: the cost of a change, folding, wider columns and tables that only grow."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.plans.replication import sync_attributes
from keelson.sources import replica
from keelson.sources.replica import append_new, saved_state, sync_step, unused_folders


def _new_root() -> str:
    return tempfile.mkdtemp(prefix="keelson-replica-") + "/r"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _files(root: str) -> dict[str, int]:
    found = [os.path.join(at, name) for at, _, names in os.walk(root) for name in names if name.endswith(".parquet")]
    return {path: os.path.getsize(path) for path in found}


def test_a_small_change_writes_few_bytes(spark):
    root = _new_root()
    table = spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    sync_step(root, table, ["id"])
    first = _files(root)
    after = sync_step(root, table.where("id % 100 = 7").withColumn("v", F.reverse("v")), ["id"])
    added = {path: size for path, size in _files(root).items() if path not in first}
    assert sum(added.values()) < 0.03 * sum(first.values())
    assert after.count() == 100_000 and after.where(F.sha2(F.col("id").cast("string"), 256) != F.col("v")).count() == 1000


@pytest.mark.parametrize("by_parent", [False, True])
def test_many_runs_equal_a_dictionary(spark, monkeypatch, by_parent):
    monkeypatch.setattr(replica, "FOLDED_PARTS", 3)
    rng, root, kept = random.Random(6), _new_root(), {}
    for run in range(9):
        keys = rng.sample([None, *range(12)], rng.choice([1, 3, 9]))
        gone = spark.createDataFrame([(k,) for k in keys], "k int")
        new = [(k, line, f"{run}-{line}") for k in keys for line in range(rng.randint(0, 2) if by_parent else 1)]
        kept = {k: v for k, v in kept.items() if k not in keys}
        for k, line, v in new:
            kept.setdefault(k, []).append((k, line, v))
        got = sync_step(root, spark.createDataFrame(new, "k int, line int, v string"), ["k"], replaced=gone if by_parent else None)
        assert _rows(got) == _rows(saved_state(spark, root).replica) == sorted((r for rows in kept.values() for r in rows), key=str)
    assert len(saved_state(spark, root).parts) < 6 and unused_folders(spark, root).count() > 0


def test_a_stop_while_folding_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(replica, "FOLDED_PARTS", 2)
    root, row = _new_root(), lambda k, v: spark.createDataFrame([(k, v)], "k int, v string")
    sync_step(root, row(1, "a"), ["k"])
    with monkeypatch.context() as stopped:
        stopped.setattr(replica, "fold", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            sync_step(root, row(1, "b"), ["k"])
    assert _rows(saved_state(spark, root).replica) == [(1, "b")]
    assert _rows(sync_step(root, row(2, "c"), ["k"])) == [(1, "b"), (2, "c")]


def test_columns_widen_without_losing_a_value(spark):
    root = _new_root()
    for sql in (
        "SELECT 1 AS k, 9007199254740993L AS score",
        "SELECT 2 AS k, 14.3D AS score, 'new' AS tier",
        "SELECT 3 AS k, 1e20D AS score, 'x' AS tier",
    ):
        sync_step(root, spark.sql(sql), ["k"])
    assert dict(saved_state(spark, root).replica.dtypes)["score"] == "double"
    last = sync_step(root, spark.sql("SELECT 4 AS k, 'high' AS score"), ["k"])
    assert _rows(last) == [(1, "9007199254740993", None), (2, "14.3", "new"), (3, "100000000000000000000", "x"), (4, "high", None)]


def test_history_only_grows(spark):
    root, key = _new_root(), ["id", "seq"]
    rows = spark.range(50).select((F.col("id") % 7).alias("id"), F.col("id").alias("seq"), F.lit("v").alias("v"))
    append_new(root, rows.where("seq < 30"), key, "seq")
    before = {path for path in _files(root) if "/state/" not in path}
    assert append_new(root, rows, key, "seq").count() == 50
    assert append_new(root, rows, key, "seq").count() == 50
    assert before <= _files(root).keys() and saved_state(spark, root).parts[-1].n_rows == 0


def test_combined_rows_do_not_depend_on_the_batches(spark, monkeypatch):
    monkeypatch.setattr(replica, "FOLDED_PARTS", 2)
    root, largest = _new_root(), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v"))
    for k, v in [(1, 5), (1, 3), (2, 1), (1, 9), (2, 0)]:
        got = sync_step(root, spark.createDataFrame([(k, v)], "k int, v int"), ["k"], combine=largest)
    assert _rows(got) == [(1, 9), (2, 1)] == _rows(saved_state(spark, root, largest).replica)


def test_attributes_keep_their_values_while_columns_widen(spark):
    # Made-up attributes whose score turns from whole numbers to fractions to text.
    attrs = [['{"score": 42}', '{"score": 9007199254740993}', "not json"], ['{"score": 14.30, "tier": "gold"}', None], ['{"score": "high", "geo": {"a": 1}}', '{"score": 1e3}']]
    log = "source_table string, record_id long, line_no int, op string, seq long, name string, status string, amount decimal(18,2), quantity int, updated_at timestamp, attrs string, set_cols array<string>"
    root, number, types = _new_root(), 0, []
    for batch in attrs:
        rows = [("accounts", number + k, None, "upsert", number + k, None, None, None, None, None, text, None) for k, text in enumerate(batch)]
        number += len(rows)
        stored = sync_attributes(spark.createDataFrame(rows, log), root)
        types.append((dict(stored.dtypes)["score"], len(stored.columns)))
    assert types == [("bigint", 3), ("double", 4), ("string", 5)]
    assert [r.score for r in stored.orderBy("record_id").collect()] == ["42", "9007199254740993", None, "14.3", None, "high", "1000"]
