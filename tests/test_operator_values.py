"""Values of record-shaping and change operators on small rows that the tests build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.functions import columns as FN
from keelson.operators import changes as C
from keelson.operators import nested as N
from keelson.operators import schema as S

LOG = (
    "change_id long, source_table string, record_id long, line_no int, op string, seq long, name string, status string, "
    "amount decimal(18,2), quantity int, updated_at timestamp, attrs string, set_cols array<string>"
)


def _log(spark, table, *changes):
    """Changes as (record, line, op, values), in the order of their ``seq``."""
    fields = ["name", "status", "amount", "quantity", "updated_at", "attrs"]
    rows = [(n, table, record, line, op, n, *[values.get(f) for f in fields], list(values)) for n, (record, line, op, values) in enumerate(changes)]
    return spark.createDataFrame(rows, LOG)


def _records(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "k int, body string").withColumn("rec", F.try_parse_json("body"))


def _rows(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=str)


def test_patch_assigns_only_the_named_columns(spark):
    log = _log(
        spark, "accounts", (1, None, "upsert", {"name": "a", "status": "new"}), (1, None, "update", {"status": None}), (1, None, "update", {"quantity": 3}),
        (2, None, "update", {"name": "never upserted"}), (3, None, "upsert", {"name": "c"}), (3, None, "delete", {}),
    )
    assert _rows(C.patch(log, "accounts"), "record_id", "name", "status", "quantity") == [(1, "a", None, 3), (3, "c", None, None)]
    replica = C.soft_delete(log, "accounts")
    assert _rows(C.active_rows(replica), "record_id") == [(1,)] and "_deleted" not in C.active_rows(replica).columns


def test_updates_of_a_product_reach_its_earlier_lines(spark):
    log = _log(
        spark, "inventory", (1, 1, "upsert", {"quantity": 5}), (1, 2, "upsert", {"quantity": 6}), (1, None, "update", {"status": "low"}),
        (1, 2, "upsert", {"quantity": 9}), (1, 1, "update", {"quantity": 1}), (2, 1, "upsert", {"quantity": 7}),
    )
    assert _rows(C.update_where(log), "record_id", "line_no", "quantity", "status") == [(1, 1, 1, "low"), (1, 2, 9, None), (2, 1, 7, None)]


def test_a_reloaded_snapshot_deletes_what_it_lacks(spark):
    old, new = (spark.createDataFrame(rows, "id int, v string") for rows in ([(1, "a"), (2, "b")], [(2, None), (3, "c")]))
    got = C.reload_snapshot(old, new, "id", ["v"])
    assert _rows(got, "id", "in_snapshot", "_deleted", "v") == [(1, False, True, "a"), (2, True, False, None), (3, True, False, "c")]


def test_kinds_of_undeclared_members(spark):
    attrs = ['{"a": 1, "b": 1, "c": true, "d": null}', '{"a": 2, "b": 1.0, "c": "x", "e": [1]}', "{broken", None, '["a"]']
    got = S.infer_columns(_records(spark, *attrs), "body")
    assert _rows(got, "field", "inferred_type", "n") == [("a", "long", 2), ("b", "double", 2), ("c", "string", 2), ("e", "json", 1)]


def test_flattened_structs_and_lists(spark):
    rows = spark.sql("""
        SELECT named_struct('x', 1, 'deep', named_struct('y', 'b')) AS a, array(named_struct('n', 1), named_struct('n', 2)) AS l, array('p', 'q') AS s
        UNION ALL SELECT NULL, array(named_struct('n', 3)), array()""")
    flat = N.flatten(rows)
    assert flat.columns == ["a_x", "a_deep_y", "l_0_n", "l_1_n", "s"]
    assert _rows(flat, *flat.columns) == [(1, "b", 1, 2, '["p","q"]'), (None, None, 3, None, None)]
    assert N.flatten(rows, max_items={"l": 1}).columns == ["a_x", "a_deep_y", "l_0_n", "s"]


def test_one_level_and_denormalised_records(spark):
    records = _records(spark, '{"id": 7, "o": {"x": 1}, "l": ["a", {"b": 2}], "e": {}, "items": [{"c": "p"}, {"c": null}]}', '{"id": 8, "l": [], "items": []}')
    shallow = N.flatten_shallow(records, "rec", ["id", "o", "l", "e"], keep=["k"])
    assert _rows(shallow, "k", "id", "o", "l", "e") == [(0, "7", '{"x":1}', 'a; {"b":2}', ""), (1, "8", None, "", None)]
    children = N.denormalize(records, "rec", "items", {"k": F.col("k")}, {"code": "c:string"})
    assert _rows(children, "k", "_index", "code") == [(0, 0, "p"), (0, 1, None)]


def test_values_out_of_paths_and_cells(spark):
    records = _records(spark, '{"p": {"age": 40}}', '{"p": {"age": "old", "sex": "F"}}', "{no json}", "plain")
    columns = N.project_paths(F.col("rec"), {"age": ("$.p.age", "bigint", None), "sex": ("$.p.sex", "string", "U")})
    assert _rows(records.where("k < 2").select("k", *columns), "k", "age", "sex") == [(0, 40, "U"), (1, None, "F")]
    cells = N.parse_json_cells(_records(spark, '{"n": 2}', "{no json}", "plain", "[1]", None), "body", {"n": "int"})
    assert _rows(cells, "k", "kind", "n") == [(0, "json", 2), (1, "text", None), (2, "text", None), (3, "text", None), (4, "text", None)]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [("2024/02/29 01:02:03", "2024-02-29T01:02:03+00:00"), ("2024-07-01 00:00:00", "2024-07-01T00:00:00+00:00"), ("soon", None), ("2023/02/29 01:02:03", None), (None, None)],
)
def test_times_as_utc_text(spark, text, wanted):
    assert spark.createDataFrame([(text,)], "t string").select(FN.normalize_timestamps(F.col("t"))).first()[0] == wanted


def test_date_parts_with_monday_first(spark):
    texts = ["20240101", "20241340", "2024-03-05", "", "0", None, "20240310"]
    got = FN.with_date_features(spark.createDataFrame([(t,) for t in texts], "t string"), "t").collect()
    dates = {"20240101": dt.date(2024, 1, 1), "20240310": dt.date(2024, 3, 10)}
    for r in got:
        d = dates.get(r.t)
        assert (r.parsed_date, r.year, r.month, r.weekday) == ((d, d.year, d.month, d.weekday()) if d else (None,) * 4)
