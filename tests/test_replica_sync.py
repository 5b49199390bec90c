"""Syncs that write before they save, and values that once came out wrong."""

from __future__ import annotations

import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.functions.columns import with_row_hash
from keelson.operators import incremental as I
from keelson.operators.schema import evolve_schema
from keelson.sources.files import read_csv
from keelson.sources.replica import saved_state, sync_step
from keelson.streaming.files import landed_row_stream, stream_new_files


def _values(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_run_stopped_before_saving_is_repeated(spark):
    root = tempfile.mkdtemp(prefix="keelson-sync-") + "/r"
    cursor = lambda n: spark.createDataFrame([(n,)], "at int")
    sync_step(root, spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), ["id"], cursor(1))
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "id int, v string")
    broken = cursor(2).withColumn("at", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        sync_step(root, batch, ["id"], broken)
    assert _values(saved_state(spark, root).replica) == [(1, "a"), (2, "b")]
    assert _values(saved_state(spark, root).cursors) == [(1,)]
    assert _values(sync_step(root, batch, ["id"], cursor(2))) == [(1, "a"), (2, "c"), (3, "d")]
    assert _values(sync_step(root, batch, ["id"], cursor(2))) == [(1, "a"), (2, "c"), (3, "d")]
    assert saved_state(spark, root).run == 3


def test_landed_rows_keep_empty_files_and_hidden_names(spark):
    d = tempfile.mkdtemp(prefix="keelson-land-")
    # Made-up landed files.
    rows = [("/1/stores_1.csv", "a\n1\n2\n"), ("/2/_stores_2.csv", "a\n1\n"), ("/3/stores_3.csv", ""), ("/4/notes.txt", "a\n1\n")]
    spark.createDataFrame(rows, "path string, content string").withColumn("modified_at", F.current_timestamp()).write.parquet(f"{d}/in")
    out = stream_new_files(landed_row_stream(spark, f"{d}/in", 1), f"{d}/work")
    assert _values(out.select("path", "records")) == [("/1/stores_1.csv", 2), ("/2/_stores_2.csv", 1), ("/3/stores_3.csv", 0)]


def test_row_hash_escapes_a_final_line_break(spark):
    row = with_row_hash(spark.createDataFrame([("x\n",)], "a string"), ["a"]).first()
    assert row.row_hash == hashlib.sha1(b'{"a": "x\\n"}').hexdigest()


def test_id_ranges_hold_large_ids(spark):
    ids = [(17592186044417999,), (-1,), (0,), (999,), (1000,)]
    out = I.id_range_batches(spark.createDataFrame(ids, "id long"), "id", 1000, start=0)
    assert all(r.batch_lo <= r.id <= r.batch_hi and r.batch_no == r.id // 1000 for r in out.collect())


def test_global_rank_is_unique_with_other_columns(spark):
    df = spark.range(0, 300_000, numPartitions=7).select(F.xxhash64("id").alias("k"), F.rand(3).alias("other"))
    assert I.global_rank(df, [F.col("k")]).select("rank").distinct().count() == 300_000


def test_read_csv_follows_each_files_own_header(spark):
    d = tempfile.mkdtemp(prefix="keelson-order-")
    for name, text in (("a.csv", "code,city\nS1,Rome\n"), ("b.csv", "city,code\nOslo,S2\n")):
        with open(os.path.join(d, name), "w") as out:
            out.write(text)
    assert _values(read_csv(spark, d, ["code", "city"])) == [("S1", "Rome"), ("S2", "Oslo")]


@pytest.mark.parametrize(("a", "b", "wide"), [("int", "smallint", "int"), ("double", "float", "double"), ("bigint", "float", "double"), ("boolean", "int", "string")])
def test_evolved_columns_are_never_narrowed(spark, a, b, wide):
    frames = [spark.sql(f"SELECT CAST(1 AS {kind}) AS x") for kind in (a, b)]
    assert dict(evolve_schema(*frames).dtypes)["x"] == wide == dict(evolve_schema(*frames[::-1]).dtypes)["x"]
