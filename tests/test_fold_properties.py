"""Property: on random change logs the fold equals the one-by-one model."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st

from keelson.operators import changes as C
from keelson.plans.replication import REPLICA_COLUMNS
from tests.compare import canonical
from tests.test_change_fold import sequential_replica

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "change_id bigint, source_table string, record_id bigint, line_no int, op string, seq bigint, "
    "committed_at timestamp, received_at timestamp, name string, status string, amount decimal(18,2), "
    "quantity int, updated_at timestamp, attrs string, set_cols array<string>"
)

change = st.tuples(
    st.sampled_from(["accounts", "inventory"]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from(["upsert", "update", "delete", "truncate", "UPSERT", None]),
    st.sampled_from([None, "n1", "n2"]),
    st.sampled_from([None, 5, 7]),
    st.sampled_from([None, [], ["name"], ["quantity"], ["name", "quantity"]]),
    st.booleans(),
)


def _rows(changes):
    rows = []
    for i, (table, rid, line, op, name, qty, set_cols, dup) in enumerate(changes):
        line = line if table == "inventory" else None
        row = (i, table, rid, line, op, 10 * (i + 1), T0, T0, name, None, Decimal("1.00"), qty, None, None, set_cols)
        rows.append(row)
        if dup:
            rows.append(row)
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25), st.integers(min_value=1, max_value=24))
def test_fold_equals_model_and_split_is_harmless(spark, changes, cut):
    rows = _rows(changes)
    log = spark.createDataFrame(list(reversed(rows)), SCHEMA)
    got = canonical([r.asDict() for r in C.apply_changes(log).collect()], REPLICA_COLUMNS)
    names = SCHEMA.split(", ")
    as_dicts = [{n.split(" ")[0]: v for n, v in zip(names, r)} for r in rows]
    assert got == canonical(sequential_replica(as_dicts), REPLICA_COLUMNS)

    a = spark.createDataFrame(rows[:cut], SCHEMA)
    b = spark.createDataFrame(rows[cut:] or rows[:1], SCHEMA)
    merged = C.merge_summaries(
        C.summarize_changes(C.valid_changes(b)).unionByName(C.summarize_changes(C.valid_changes(a)))
    )
    if cut < len(rows):
        split = canonical([r.asDict() for r in C.replica_from_summary(merged).collect()], REPLICA_COLUMNS)
        assert split == got
