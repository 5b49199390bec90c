"""Stored tables, histories and child tables against plain-Python versions of the same jobs."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keelson.operators import changes as C
from keelson.operators.schema import plain_number
from keelson.operators.versions import row_versions
from keelson.plans import api_sync, invoices, replication, user_tables
from keelson.plans.replication import attribute_columns
from keelson.sources.replica import sync_step
from keelson.tables import table
from tests.compare import canonical
from tests.test_change_fold import sequential_replica

VALUES = list(C.VALUE_COLUMNS)


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _dicts(frame):
    return [row.asDict() for row in frame.collect()]


def _valid(row):
    if row["op"] not in ("upsert", "update", "delete", "truncate") or row["seq"] is None:
        return False
    if row["op"] == "truncate":
        return True
    return row["record_id"] is not None and not (row["source_table"] == "inventory" and row["op"] == "upsert" and row["line_no"] is None)


def sequential_versions(rows):
    """Versions found by applying the valid changes one by one."""
    state, versions = {}, {}
    for r in sorted({x["change_id"]: x for x in rows if _valid(x)}.values(), key=lambda x: x["seq"]):
        name, record, line = r["source_table"], r["record_id"], r["line_no"]
        if r["op"] == "truncate":
            keys = [k for k in state if k[0] == name]
        elif r["op"] == "upsert":
            keys = [(name, record, line)]
        elif name == "inventory" and line is None:
            keys = [k for k in state if k[:2] == (name, record)]
        else:
            keys = [k for k in [(name, record, line)] if k in state]
        for key in keys:
            now = dict(state.get(key, {}))
            if r["op"] == "upsert":
                now = {c: r[c] for c in VALUES} | {"_deleted": False}
            elif r["op"] == "update":
                now |= {c: r[c] for c in r["set_cols"] or [] if c in VALUES}
            else:
                now["_deleted"] = True
            if now != state.get(key):
                known = versions.setdefault(key, [])
                if known:
                    known[-1] |= {"valid_to_seq": r["seq"], "valid_to": r["committed_at"]}
                known.append(now | {"valid_from_seq": r["seq"], "valid_from": r["committed_at"], "valid_to_seq": None, "valid_to": None})
            state[key] = now
    return [dict(zip(("source_table", "record_id", "line_no"), key)) | v for key, found in versions.items() for v in found]


@pytest.mark.parametrize("spans", [1, 7])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_versions_match_changes_applied_one_by_one(spark, data_dir, scale, spans):
    log = table(spark, f"{data_dir}/{scale}", "change_log")
    low, high = log.agg(F.min("seq"), F.max("seq")).first()
    found = row_versions(log, span=(high - low) // spans + 1)
    assert canonical(_dicts(found), found.columns) == canonical(sequential_versions(_dicts(log)), found.columns)


def test_merge_returns_the_rows_it_alters(spark, folder):
    log, marks = _dicts(table(spark, folder, "change_log")), _dicts(table(spark, folder, "checkpoints"))
    mark = max((r["seq"] for r in marks), default=-1)
    key = lambda r: (r["source_table"], r["record_id"], r["line_no"])
    before = {key(r): r for r in sequential_replica([r for r in log if r["seq"] is not None and r["seq"] <= mark])}
    expected = []
    for row in sequential_replica(log):
        was = before.get(key(row))
        if was != row:
            effect = "inserted" if was is None else "updated" if was["_deleted"] == row["_deleted"] else "deleted" if row["_deleted"] else "restored"
            expected.append(row | {"effect": effect})
    found = replication.stored_replica_merge(spark, folder)
    assert canonical(_dicts(found), found.columns) == canonical(expected, found.columns)


def _object(text):
    try:
        value = json.loads(text or "null", parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _plain(number):
    text = format(number, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def test_attributes_keep_their_exact_values(spark, folder):
    expected = {}
    for row in sequential_replica(_dicts(table(spark, folder, "change_log"))):
        if row["source_table"] == "accounts":
            attrs = _object(row["attrs"]) or {}
            score = attrs.get("score")
            score = _plain(score) if isinstance(score, Decimal) else score
            expected[row["record_id"]] = (score, attrs.get("tier"), attrs.get("tags"), attrs.get("geo"), row["_deleted"])
    parsed = lambda text: None if text is None else json.loads(text, parse_float=Decimal, parse_int=Decimal)
    found = replication.evolving_attributes_sync(spark, folder).collect()
    assert {r.record_id: (r.score, r.tier, parsed(r.tags), parsed(r.geo), r._deleted) for r in found} == expected


def test_numbers_are_written_in_plain_digits(spark):
    texts = ["42", "42.0", "14.30", "-0.50", "0", "-0.0", "1.5e3", "1.25E-3", "12e-1", "123456789012345678901234567890.10"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(plain_number(F.col("t")).alias("n")).collect()
    assert [r.n for r in found] == ["42", "42", "14.3", "-0.5", "0", "0", "1500", "0.00125", "1.2", "123456789012345678901234567890.1"]


def _readable(response):
    body = _object(response["body"])
    return body if body and isinstance(body.get("results"), list) else None


def test_child_tables_hold_each_list_element(spark, folder):
    keys = {"recalls": ("recall_number", "product_description"), "products": ("product_id", "product_ndc")}
    lists = {"recalls": ["products"], "products": ["ingredients", "related"]}
    latest = {}
    for response in sorted(_dicts(table(spark, folder, "api_responses")), key=lambda r: (r["fetched_at"], r["response_id"])):
        for record in (_readable(response) or {"results": []})["results"]:
            key = next((record[k] for k in keys.get(response["endpoint"], ()) if record.get(k)), None)
            if key:
                latest[response["endpoint"], key] = record
    expected = [
        {"child_table": f"{endpoint}_{name}", "_parent_id": key, "_index": at} | {c: item.get(c) for c in ("product_code", "quantity", "name", "strength", "url")}
        for (endpoint, key), record in latest.items() for name in lists[endpoint] for at, item in enumerate(record.get(name) or [])
    ]
    found = api_sync.endpoint_child_tables(spark, folder)
    assert canonical(_dicts(found), found.columns) == canonical(expected, found.columns)


def test_open_requests_are_those_without_a_readable_answer(spark, folder):
    responses = sorted(_dicts(table(spark, folder, "api_responses")), key=lambda r: (r["fetched_at"], r["response_id"]))
    asked, linked, answered = {}, {}, set()
    for r in responses:
        if r["request_url"]:
            asked.setdefault(r["request_url"], []).append(r)
        if body := _readable(r):
            answered.add(r["request_url"])
            if body.get("next_page_url"):
                linked[body["next_page_url"]] = r
    expected = []
    for url in (asked.keys() | linked.keys()) - answered:
        last = asked[url][-1] if url in asked else linked[url]
        expected.append({
            "request_url": url, "endpoint": last["endpoint"], "seed_key": last["seed_key"],
            "attempts": len(asked.get(url, [])), "last_status": last["status_code"] if url in asked else None,
        })
    found = api_sync.open_page_requests(spark, folder)
    assert canonical(_dicts(found), found.columns) == canonical(expected, found.columns)


def _time(text):
    for form in ("%Y/%m/%d %H:%M:%S", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text or "", form)
        except ValueError:
            pass
    return None


def test_line_items_follow_the_newest_document(spark, folder):
    pages = {r["doc_id"]: "\n".join(p or "" for p in r["pages"]) for r in _dicts(table(spark, folder, "invoice_texts"))}
    expected = []
    for invoice in _dicts(invoices.invoice_document_ingest(spark, folder)):
        found = [re.fullmatch(r"(.*\S) {2,}(\d+) x (.+)", line.strip()) for line in pages[invoice["doc_id"]].split("\n")]
        for item_no, (description, quantity, price) in enumerate((m.groups() for m in found if m), 1):
            whole, _, cents = re.sub(r"[^0-9.-]", "", price.replace(",", ".")).rpartition(".")
            expected.append({
                "invoice_id": invoice["invoice_id"], "item_no": item_no, "doc_id": invoice["doc_id"], "description": description,
                "quantity": int(quantity), "unit_price": float(f"{whole.replace('.', '')}.{cents}" if whole else cents),
            })
    items = invoices.invoice_line_items(spark, folder)
    assert canonical(_dicts(items), items.columns) == canonical(expected, items.columns)


def test_user_tables_keep_a_full_replica(spark, sf001):
    root = tempfile.mkdtemp(prefix="keelson-user-") + "/r"
    cursors = table(spark, sf001, "cursors")
    first, _ = user_tables.sync_tables(spark, sf001, user_tables.DEFAULT_DEFINITIONS, cursors, root)
    counts = {name: rows.count() for name, rows in first.items()}
    assert counts["accounts"] == table(spark, sf001, "source_rows").where("row_id IS NOT NULL").select("row_id").distinct().count()
    again, _ = user_tables.sync_tables(spark, sf001, user_tables.DEFAULT_DEFINITIONS, cursors, root)
    assert {name: rows.count() for name, rows in again.items()} == counts


def test_rows_with_a_null_in_their_key_are_replaced(spark):
    root = tempfile.mkdtemp(prefix="keelson-null-key-") + "/r"
    rows = lambda value: spark.createDataFrame([(1, None, value)], "id int, line int, v string")
    sync_step(root, rows("a"), ["id", "line"])
    assert [tuple(r) for r in sync_step(root, rows("b"), ["id", "line"]).collect()] == [(1, None, "b")]


def test_attributes_are_parsed_once(spark, capsys):
    attribute_columns(spark.range(1).select("id", F.col("id").cast("string").alias("attrs")), "id").explain()
    plan = capsys.readouterr().out.lower().replace("_", "")
    assert (plan.count("parsejson("), plan.count("jsontostructs(") + plan.count("fromjson(")) == (1, 1)
