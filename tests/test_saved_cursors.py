"""Cursors and replicas over several runs: stopped loads, idle tables, rows without a time."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from keelson.plans.user_tables import TableDefinition, sync_table
from keelson.sources.replica import saved_state

DAY = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def _root() -> str:
    return tempfile.mkdtemp(prefix="keelson-cursors-") + "/r"


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_rows_without_a_time_never_bring_an_older_row_back(spark):
    none = spark.createDataFrame([], "table_name string, scope string, cursor_ts timestamp, tie_id long")
    rows = lambda *r: lambda *_: spark.createDataFrame(list(r), "id int, at timestamp, v string")
    definition = lambda source: TableDefinition("t", source, ("id",), cursor_column="at", order=("at", "v"))
    root, source = _root(), rows((1, DAY(1), "new"), (1, None, "old"), (2, None, "a"))
    for _ in range(2):
        stored, _cursors = sync_table(spark, "", definition(source), none, root)
        assert _rows(stored) == [(1, DAY(1), "new"), (2, None, "a")]
    assert saved_state(spark, f"{root}/t").parts[-1].n_rows == 0
    stored, _cursors = sync_table(spark, "", definition(rows((1, None, "old"), (2, None, "b"))), none, root)
    assert _rows(stored) == [(1, DAY(1), "new"), (2, None, "b")]
