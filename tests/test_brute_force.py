"""Text-heavy jobs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import base64
import csv
import hashlib
import io
import json
import re
import xml.etree.ElementTree as ET

import pytest

from keelson.plans import api_sync, invoices, records
from keelson.tables import table

SCALES = ["sf0.01", "odd"]


def rows(df):
    return [r.asDict() for r in df.collect()]


def py_csv_records(content: str):
    text = content[1:] if content.startswith("﻿") else content
    recs = [r for r in csv.reader(io.StringIO(text, newline="")) if r and r != [""]]
    return recs[0], recs[1:]


def is_csv(path):
    return path.lower().endswith(".csv")


def table_of(path):
    base = path.rsplit("/", 1)[-1]
    return base.rsplit("_", 1)[0] if "_" in base else ""


def py_json_string(s: str) -> str:
    return json.dumps(s)


@pytest.mark.parametrize("scale", SCALES)
def test_row_hash_matches_json_dumps(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {r["row_id"]: r["row_hash"] for r in rows(records.row_hash_keys(spark, folder))}
    for r in rows(table(spark, folder, "source_rows")):
        obj = {k: r[k] for k in ["email", "first_name", "last_name", "row_id", "status"]}
        text = json.dumps(obj, sort_keys=True)
        assert got[r["row_id"]] == hashlib.sha1(text.encode("utf-8")).hexdigest()


def py_records(responses):
    keys = {"recalls": ("recall_number", "product_description"), "products": ("product_id", "product_ndc"),
            "reports": ("report_id", "received_date")}
    out = []
    for r in responses:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("results"), list):
            continue
        for pos, rec in enumerate(doc["results"]):
            p, f = keys[r["endpoint"]]
            key = None
            for cand in (rec.get(p), rec.get(f)):
                if cand is not None and str(cand) != "":
                    key = str(cand)
                    break
            out.append({"response_id": r["response_id"], "endpoint": r["endpoint"], "pos": pos, "record_key": key,
                        "fetched_at": r["fetched_at"], "rec": rec})
    return out


def py_latest(recs, endpoint):
    best = {}
    for r in recs:
        if r["endpoint"] != endpoint or r["record_key"] is None:
            continue
        k = r["record_key"]
        order = (r["fetched_at"], r["response_id"], r["pos"])
        if k not in best or order > best[k][0]:
            best[k] = (order, r)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_api_records_and_children(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    recs = py_records(rows(table(spark, folder, "api_responses")))
    got = {(r["response_id"], r["pos"]): r["record_key"] for r in rows(api_sync.unwrap_api_records(spark, folder))}
    assert got == {(r["response_id"], r["pos"]): r["record_key"] for r in recs}

    recalls = py_latest(recs, "recalls")
    codes = {r["recall_key"]: r["product_codes"] for r in rows(api_sync.pluck_child_field(spark, folder))}
    assert codes == {k: ", ".join(p["product_code"] for p in (r["rec"].get("products") or [])) for k, r in recalls.items()}

    products = py_latest(recs, "products")
    links = {(r["product_key"], r["ingredient_id"]): r["name"] for r in rows(api_sync.url_link_table(spark, folder))}
    want = {}
    for k, r in products.items():
        for e in r["rec"].get("related") or []:
            seg = (e.get("url") or "").rstrip("/").rsplit("/", 1)[-1]
            if seg.isdigit():
                want.setdefault((k, int(seg)), e.get("name"))
    assert links == want

    reports = py_latest(recs, "reports")
    packed = {r["report_key"]: r["patient_json"] for r in rows(api_sync.pack_nested_json(spark, folder))}
    for k, r in reports.items():
        p = r["rec"].get("patient")
        assert (json.loads(packed[k]) if packed[k] is not None else None) == p


@pytest.mark.parametrize("scale", SCALES)
def test_page_chains(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    resp = rows(table(spark, folder, "api_responses"))
    by_url = {}
    for r in resp:
        by_url.setdefault(r["request_url"], []).append(r)
    want = set()
    for s in resp:
        if re.search(r"[?&]cursor=", s["request_url"]):
            continue
        cur, hop, seen = s, 0, set()
        while cur is not None and cur["response_id"] not in seen:
            seen.add(cur["response_id"])
            want.add((s["response_id"], cur["response_id"], hop))
            try:
                nxt = json.loads(cur["body"]).get("next_page_url")
            except (ValueError, AttributeError):
                break
            cands = sorted(by_url.get(nxt, []), key=lambda x: (x["fetched_at"], x["response_id"])) if nxt else []
            cur, hop = (cands[0] if cands else None), hop + 1
    got = {(r["start_id"], r["response_id"], r["hop"]) for r in rows(api_sync.page_chain_fetch(spark, folder))}
    assert got == want


def py_first(text, patterns):
    for p in patterns:
        m = re.search(p, text, re.IGNORECASE)
        if m and m.group(1).strip():
            return m.group(1).strip()
    return None


def py_amount(raw):
    s = re.sub(r"[^0-9.\-]", "", raw.replace(",", "."))
    if s.count(".") > 1:
        head, tail = s.rsplit(".", 1)
        s = head.replace(".", "") + "." + tail
    try:
        return float(s)
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_amounts_and_totals(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    for r in rows(invoices.normalize_amounts(spark, folder)):
        assert r["amount"] == py_amount(r["raw"])
    labels = {"discount": r"Total\s*discount", "taxable_amount": r"Taxable\s*amount", "tax_rate": r"Tax\s*rate",
              "total_taxes": r"Total\s*taxes", "shipping": r"Shipping", "total_amount": r"Total\s*amount"}
    got = {r["doc_id"]: r for r in rows(invoices.invoice_totals_extract(spark, folder))}
    for d in rows(table(spark, folder, "invoice_texts")):
        lines = [ln.strip() for ln in "\n".join(p or "" for p in d["pages"]).split("\n")]
        for name, label in labels.items():
            want = None
            for ln in lines:
                if not re.match(label, ln, re.IGNORECASE):
                    continue
                if name == "tax_rate":
                    m = re.search(r"(\d{1,3})", ln)
                    v = int(m.group(1)) if m else None
                else:
                    m = re.search(r"([0-9.,]+)", ln)
                    v = py_amount(m.group(1)) if m else None
                if v is not None:
                    want = v
                    break
            assert got[d["doc_id"]][name] == want, (d["doc_id"], name)


@pytest.mark.parametrize("scale", SCALES)
def test_html_lines(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r["page_id"], r["line_no"]): r["text"] for r in rows(records.html_text_lines(spark, folder))}
    want = {}
    for p in rows(table(spark, folder, "pages")):
        text = re.sub(r"<[^>]+>", "", p["html"] or "")
        lines = [s.strip() for s in re.split(r"\r\n|\r|\n", text)]
        for i, s in enumerate([s for s in lines if s], 1):
            want[(p["page_id"], i)] = s
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_base64_round_trip(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    src = {r["row_id"]: r["notes"] for r in rows(table(spark, folder, "source_rows"))}
    for r in rows(records.base64_columns(spark, folder)):
        n = src[r["row_id"]]
        assert r["notes_b64"] == (base64.b64encode(n.encode()).decode() if n is not None else None)
        assert r["notes_back"] == n


def py_date(raw):
    import datetime as dt

    if raw is None:
        return None
    s = " ".join(raw.split())
    checks = [
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
        (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
        (r"\d{1,2}/\d{1,2}/\d{2}", "%m/%d/%y"),
        (r"[A-Za-z]+ \d{1,2}, \d{4}", "%B %d, %Y"), (r"[A-Za-z]+ \d{1,2} \d{4}", "%B %d %Y"),
        (r"[A-Za-z]+ \d{1,2}, \d{4}", "%b %d, %Y"), (r"[A-Za-z]+ \d{1,2} \d{4}", "%b %d %Y"),
    ]
    for shape, fmt in checks:
        if re.fullmatch(shape, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("scale", SCALES)
def test_invoice_dates(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    raw = {r["doc_id"]: r["invoice_date_raw"] for r in rows(invoices.invoice_field_extract(spark, folder))}
    for r in rows(invoices.normalize_dates(spark, folder)):
        assert r["invoice_date"] == py_date(raw[r["doc_id"]]), raw[r["doc_id"]]
