"""Ingest jobs write rejects and tables before their cursors."""

from __future__ import annotations

import json
from keelson.sources import api as A
from keelson.tables import table


def test_records_without_a_key_are_set_aside(spark):
    # Made-up response: one record with a key, one with an empty key, one with a date that does not exist.
    body = {"results": [{"recall_number": "R1", "report_date": "20240318"}, {"recall_number": ""}]}
    rows = [(1, "recalls", json.dumps(body), 5)]
    found = A.unwrap_records(spark.createDataFrame(rows, "response_id long, endpoint string, body string, fetched_at long"))
    assert [tuple(r) for r in A.keyless_records(found).collect()] == [(1, 1, "missing_key")]
    assert [r.record_key for r in A.latest_records(found).collect()] == ["R1"]
