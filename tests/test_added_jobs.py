"""Jobs checked against plain-Python versions over the same tables, and against small rows that the tests build."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keelson.operators import incremental as I
from keelson.plans import api_sync, records, replication
from keelson.streaming.ranges import stream_ranges


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _read(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _utc(value):
    """Spark gives times without a zone, in the zone of this process."""
    return None if value is None else value.astimezone(dt.timezone.utc)


def test_missed_changes_equal_a_simulation_of_daily_syncs(spark, folder):
    by_table = {}
    for r in {r["change_id"]: r for r in _read(folder, "change_log")}.values():
        by_table.setdefault(r["source_table"], []).append(r)
    wanted, hour = set(), dt.timedelta(hours=1)
    for name, rows in by_table.items():
        cursor, day = None, min(r["received_at"] for r in rows).replace(hour=0, minute=0, second=0, microsecond=0)
        read, first_cursor = set(), {}
        while len(first_cursor) < len(rows):
            day += dt.timedelta(days=1)
            present = [r for r in rows if r["received_at"] < day]
            for r in present:
                first_cursor.setdefault(r["change_id"], cursor)
            taken = [r for r in present if cursor is None or r["committed_at"] >= cursor - 2 * hour]
            read |= {r["change_id"] for r in taken}
            cursor = max([r["committed_at"] for r in taken] + ([cursor] if cursor else []), default=None)
        for r in rows:
            if r["change_id"] not in read:
                behind = first_cursor[r["change_id"]]
                wanted.add((r["change_id"], name, behind, math.ceil((behind - r["committed_at"]) / hour)))
    got = {(r.change_id, r.source_table, _utc(r.cursor_ts), r.buffer_hours) for r in replication.missed_late_changes(spark, folder).collect()}
    assert got == wanted and wanted


def test_audit_equals_a_comparison_row_by_row(spark, folder):
    replica = {r.record_id: r for r in replication.replicated(spark, folder).where("source_table = 'accounts'").collect()}
    source = {r["row_id"]: r["updated_at"] for r in _read(folder, "source_rows")}
    wanted = {}
    for key in replica.keys() | source.keys():
        held, at = replica.get(key), source.get(key)
        ours = _utc(held.updated_at) if held else None
        if key in source:
            stale = at is not None and (ours is None or at > ours)
            finding = "missing" if held is None else "deleted" if held._deleted else "stale" if stale else None
        else:
            finding = None if held._deleted else "extra"
        if finding:
            wanted[key] = (finding, at, ours)
    got = {r.record_id: (r.finding, _utc(r.source_updated_at), _utc(r.replica_updated_at)) for r in replication.replica_source_audit(spark, folder).collect()}
    assert got == wanted and {f for f, *_ in wanted.values()} >= {"deleted", "stale"}


def test_reactions_equal_a_walk_over_the_latest_reports(spark, folder):
    latest = {}
    for response in _read(folder, "api_responses"):
        try:
            body = json.loads(response["body"])
        except ValueError:
            continue
        found = body.get("results") if isinstance(body, dict) and response["endpoint"] == "reports" else None
        for place, report in enumerate(found if isinstance(found, list) else []):
            key = report.get("report_id") or report.get("received_date")
            at = (response["fetched_at"], response["response_id"], place)
            if key and (key not in latest or latest[key][0] < at):
                latest[key] = (at, report)
    wanted = set()
    for key, (_, report) in latest.items():
        for place, reaction in enumerate((report.get("patient") or {}).get("reactions") or []):
            wanted.add((str(key), place, reaction.get("term"), reaction.get("outcome")))
    assert {tuple(r) for r in api_sync.report_reactions(spark, folder).collect()} == wanted and wanted


def _catalog(spark, *columns):
    schema = "source_system string, table_schema string, table_name string, column_name string, ordinal_position int, data_type string, numeric_precision int, numeric_scale int, key_position int"
    rows = [("s", "p", "t", name, k, kind, None, None, key) for k, (name, kind, key) in enumerate(columns)]
    return spark.createDataFrame(rows[::-1], schema)


def test_a_table_is_loaded_by_its_catalog_entry(spark):
    rows = spark.sql("SELECT 1 AS `Order ID`, TIMESTAMP '2024-07-01 12:00:00Z' AS updatedAt, '7' AS n, 'x' AS phone")
    entry = _catalog(spark, ("updated_at", "datetime", None), ("OrderID", "bigint", 1), ("n", "integer", None), ("shape", "geometry", None))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        loaded = records.load_by_catalog(entry, rows, tempfile.mkdtemp(prefix="keelson-catalog-") + "/r", "updated_at")
        assert loaded.dtypes == [("updated_at", "timestamp_ntz"), ("order_id", "bigint"), ("n", "int"), ("shape", "string")]
        assert tuple(loaded.first()) == (dt.datetime(2024, 7, 1, 12), 1, 7, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_colliding_names_stop_the_load(spark):
    entry = _catalog(spark, ("OrderID", "bigint", 1), ("order id", "text", None))
    with pytest.raises(ValueError, match="collide"):
        records.load_by_catalog(entry, spark.range(1), "unused")


def test_a_deep_page_equals_the_sorted_rows(spark):
    rows = spark.range(5000).select(F.col("id"), F.when(F.col("id") % 7 > 0, F.col("id") % 11).alias("k")).repartition(6)
    order = [F.col("k").asc_nulls_last(), F.col("id").desc()]
    wanted = sorted(((r.k is None, r.k or 0, -r.id) for r in rows.collect()))[2990:3020]
    for most_sorted in (10, 10_000):
        page = I.offset_slice(rows, order, 2990, 30, most_sorted=most_sorted).collect()
        assert [r.id for r in sorted(page, key=lambda r: r.pos)] == [-w[2] for w in wanted]
        assert sorted(r.pos for r in page) == list(range(2991, 3021))


def test_a_range_stream_stops_between_ranges_and_goes_on(spark):
    rows = spark.range(0, 10_000, 7).select(F.when(F.col("id") > 5000, F.col("id") + 10**12).otherwise(F.col("id")).alias("row_id"))
    work = tempfile.mkdtemp(prefix="keelson-stops-")
    ranges = lambda frame: frame.select("range_lo").distinct().count()
    assert ranges(stream_ranges(rows, [], work, ranges_per_batch=2, most_batches=2)) == 4
    copied = stream_ranges(rows, [], work, ranges_per_batch=2)
    assert copied.count() == copied.distinct().count() == rows.count() and ranges(copied) == 10
    assert spark.read.parquet(f"{work}/out").groupBy("batch").agg(F.countDistinct("range_lo").alias("n")).agg(F.max("n")).first()[0] == 2
