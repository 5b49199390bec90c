"""File, page and chain sources on small inputs the tests write themselves."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from keelson.operators.schema import TableSpec
from keelson.sources.files import read_csv, read_new_files
from keelson.sources.pages import fetch_per_key, read_pages


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def test_read_csv_named_columns_typed(spark):
    d = tempfile.mkdtemp(prefix="keelson-csv-")
    # Made-up contact rows, with a quoted comma and a doubled quote.
    _write(f"{d}/a.csv", 'has_id,name,city,created_at,extra\nx1,"Doe, Jo",Oslo,2024/01/02 03:04:05,z\nx2,"say ""hi""",Rome,soon,z\n')
    spec = TableSpec("contacts", ("has_id",), {"has_id": "STRING", "created_at": "UTC_DATETIME"})
    rows = {r.has_id: r for r in read_csv(spark, f"{d}/a.csv", ["has_id", "name", "city", "created_at"], spec).collect()}
    assert rows["x1"].name == "Doe, Jo" and rows["x1"].created_at is not None
    assert rows["x2"].name == 'say "hi"' and rows["x2"].created_at is None


def test_read_csv_splits_large_files_and_keeps_cells_that_span_lines(spark):
    d = tempfile.mkdtemp(prefix="keelson-csvl-")
    # Made-up rows: one long file, and small ones with odd names, headers and cells.
    _write(f"{d}/long.csv", "id,name\n" + "".join(f'{k},"n, {k}"\n' for k in range(50_000)))
    _write(f"{d}/x/a b+[1].csv", '\ufeffname,more,id\r\n"two\nlines",5" pipe,a\r\n\r\n"say ""hi""",,b\r\n')
    _write(f"{d}/head.csv", '"a\nb",id\nx,c\n')
    _write(f"{d}/other.csv", "city\nOslo\n")
    _write(f"{d}/empty.csv", "")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = read_csv(spark, d, ["id", "name"]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    long = [r for r in rows if r.id and r.id.isdigit()]
    assert sorted((int(r.id), r.name) for r in long) == [(k, f"n, {k}") for k in range(50_000)]
    assert len({r.task for r in long}) > 3
    rest = {(r.id, r.name) for r in rows if not (r.id and r.id.isdigit())}
    assert rest == {("a", "two\nlines"), ("b", 'say "hi"'), ("c", None), (None, None)} and len(rows) == 50_004


def test_read_new_files_after_cursor(spark):
    d = tempfile.mkdtemp(prefix="keelson-new-")
    _write(f"{d}/old.pdf", "a", mtime=1_700_000_000)
    _write(f"{d}/new.pdf", "b", mtime=1_720_000_000)
    _write(f"{d}/new.PDF", "c", mtime=1_720_000_000)
    got = read_new_files(spark, d, ".pdf", since="2024-01-01T00:00:00Z").select("path").collect()
    assert [os.path.basename(r.path) for r in got] == ["new.pdf"]


def test_read_pages_covers_every_record_once(spark):
    total, size = 53, 10

    def fetch(offset, limit):
        # Made-up records standing in for an API's pages.
        return [{"id": i} for i in range(offset, min(offset + limit, total))]

    ids = [int(r.record.split(": ")[1].rstrip("}")) for r in read_pages(spark, fetch, total, size).collect()]
    assert sorted(ids) == list(range(total))


def test_fetch_per_key_follows_each_chain(spark):
    seeds = spark.createDataFrame([("a",), ("b",), ("c",)], "seed string")

    def fetch(seed, token):
        # Made-up chains: "a" has three pages, "b" one, "c" loops back to its first token.
        page = 0 if token is None else int(token)
        if seed == "c":
            return [{"s": seed, "p": page}], "1"
        last = {"a": 2, "b": 0}[seed]
        return [{"s": seed, "p": page}], (str(page + 1) if page < last else None)

    got = sorted((r.seed, r.page_no) for r in fetch_per_key(seeds, "seed", fetch).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1), ("c", 2)]
