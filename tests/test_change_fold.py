"""The change fold against a sequential model that applies changes one by one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from keelson.operators import changes as C
from keelson.plans import replication as R
from keelson.tables import table
from tests.compare import canonical

VALUES = list(C.VALUE_COLUMNS)


def sequential_replica(rows):
    """Apply valid changes in seq order to a dict, as a replicating client would."""
    valid = {}
    for r in rows:
        op = r["op"]
        if op not in C.VALID_OPS or r["seq"] is None:
            continue
        if r["record_id"] is None and op != "truncate":
            continue
        if r["source_table"] == "inventory" and op == "upsert" and r["line_no"] is None:
            continue
        valid[r["change_id"]] = r
    state = {}
    for r in sorted(valid.values(), key=lambda x: x["seq"]):
        t, rid, line, op = r["source_table"], r["record_id"], r["line_no"], r["op"]
        if op == "truncate":
            for k, v in state.items():
                if k[0] == t:
                    v["_deleted"] = True
            continue
        if t == "inventory" and line is None:
            targets = [k for k in state if k[0] == t and k[1] == rid]
        else:
            targets = [(t, rid, line)]
        if op == "upsert":
            key = (t, rid, line)
            state[key] = {**{c: r[c] for c in VALUES}, "_deleted": False, "_seq": r["seq"]}
            continue
        for key in targets:
            if key not in state:
                continue
            row = state[key]
            if op == "update":
                for c in r["set_cols"] or []:
                    if c in VALUES:
                        row[c] = r[c]
            else:
                row["_deleted"] = True
            row["_seq"] = max(row["_seq"], r["seq"])
    return [{"source_table": k[0], "record_id": k[1], "line_no": k[2], **v} for k, v in state.items()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fold_matches_sequential_model(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = [r.asDict() for r in R.change_feed_replication(spark, folder).collect()]
    log = [r.asDict() for r in table(spark, folder, "change_log").collect()]
    want = sequential_replica(log)
    cols = R.REPLICA_COLUMNS
    assert canonical(got, cols) == canonical(want, cols)


def test_fold_is_order_free_and_replay_safe(spark, sf001):
    log = table(spark, sf001, "change_log")
    once = C.summarize_changes(C.valid_changes(log))
    early, late = log.filter("seq % 3 = 0"), log.filter("seq % 3 <> 0 OR seq IS NULL")
    parts = C.merge_summaries(
        C.summarize_changes(C.valid_changes(late)).unionByName(C.summarize_changes(C.valid_changes(early)))
    )
    replayed = C.merge_summaries(parts.unionByName(C.summarize_changes(C.valid_changes(log))))
    cols = R.REPLICA_COLUMNS
    a = canonical([r.asDict() for r in C.replica_from_summary(once).collect()], cols)
    b = canonical([r.asDict() for r in C.replica_from_summary(replayed).collect()], cols)
    assert a == b


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _log(spark, rows):
    schema = (
        "change_id bigint, source_table string, record_id bigint, line_no int, op string, seq bigint, "
        "committed_at timestamp, received_at timestamp, name string, status string, amount decimal(18,2), "
        "quantity int, updated_at timestamp, attrs string, set_cols array<string>"
    )
    full = []
    for i, (table_, rid, line, op, seq, name, qty, set_cols) in enumerate(rows):
        full.append((i, table_, rid, line, op, seq, T0, T0, name, None, Decimal("1.00"), qty, None, None, set_cols))
    return spark.createDataFrame(full, schema)


def test_products_scenario(spark):
    """Upsert 1-3, patch 1, truncate, upsert 4 and 5, upsert 1 again, delete 5."""
    rows = [
        ("products", 1, None, "upsert", 1, "a", 10, None),
        ("products", 2, None, "upsert", 2, "b", 20, None),
        ("products", 3, None, "upsert", 3, "c", 30, None),
        ("products", 1, None, "update", 4, None, 11, ["quantity"]),
        ("products", None, None, "truncate", 5, None, None, None),
        ("products", 4, None, "upsert", 6, "d", 40, None),
        ("products", 5, None, "upsert", 7, "e", 50, None),
        ("products", 1, None, "upsert", 8, "a2", 12, None),
        ("products", 5, None, "delete", 9, None, None, None),
        # A repeated delivery and an update of a key never upserted change nothing.
        ("products", 5, None, "delete", 9, None, None, None),
        ("products", 9, None, "update", 10, "zz", 99, ["name"]),
    ]
    out = {r["record_id"]: r for r in C.apply_changes(_log(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert {k for k, r in out.items() if not r["_deleted"]} == {1, 4}
    assert out[1]["name"] == "a2" and out[1]["quantity"] == 12
    assert out[5]["_seq"] == 9


def test_partial_key_update_and_null_assignment(spark):
    rows = [
        ("inventory", 7, 1, "upsert", 1, "x", 5, None),
        ("inventory", 7, 2, "upsert", 2, "y", 6, None),
        ("inventory", 7, None, "update", 3, None, None, ["quantity"]),
        ("inventory", 7, 3, "upsert", 4, "z", 7, None),
        ("inventory", 7, 2, "update", 5, None, 9, ["quantity", "name"]),
    ]
    out = {r["line_no"]: r for r in C.apply_changes(_log(spark, rows)).collect()}
    assert out[1]["quantity"] is None and out[1]["name"] == "x"
    assert out[2]["quantity"] == 9 and out[2]["name"] is None
    assert out[3]["quantity"] == 7
    assert out[1]["_seq"] == 3 and out[3]["_seq"] == 4
