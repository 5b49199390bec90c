"""CSV files cut into blocks anywhere give the records of Python's csv module."""

from __future__ import annotations

import csv
import io
import os
import random
import tempfile

import pytest

from keelson.sources import csv_files


def _plain(text: str) -> list[list[str]]:
    return [row for row in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if row]


def test_state_after_a_line_equals_the_csv_module():
    rng = random.Random(8)
    for _ in range(20_000):
        line = "".join(rng.choices('a,"" ', k=rng.randint(0, 9)))
        for opened in (False, True):
            # An open cell swallows the next line, so one record comes back instead of two.
            rows = list(csv.reader(io.StringIO(('"' if opened else "") + f"{line}\nend\n", newline="")))
            wanted = rows[-1] != ["end"]
            assert csv_files.ends_open(line, opened) == wanted, (line, opened)


@pytest.mark.parametrize("block", [200, 5_000, 10_000_000])
def test_blocks_of_any_size_give_the_same_records(spark, block):
    d, rng = tempfile.mkdtemp(prefix="keelson-blocks-"), random.Random(block)
    cells = ["x", "", '"a, b"', '"two\nlines"', '"say ""hi""\n\n\r\n,"', '5" pipe', '"ab"c', "é", '"' + "long\n" * 60 + '"']
    texts = {
        "mixed.csv": "﻿id,b,c\r\n" + "".join(f"{k}," + ",".join(rng.choices(cells, k=2)) + rng.choice(["\n", "\r\n", "\n\n"]) for k in range(600)),
        "open.csv": 'id,b\n1,"never closed\n2,x\n' + "3,y\n" * 90,
        "spans.csv": '"i\nd",b\n1,2\n',
        "empty.csv": "",
        "header.csv": "id,b\n",
    }
    for name, text in texts.items():
        with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        records = csv_files.csv_records(spark, d, "*.csv").collect()
        picked = csv_files.csv_records(spark, d, "*.csv", ["b", "none"]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in texts.items():
        header, *rows = _plain(text) or [[]]
        own = sorted((r.line, r.header, r.cells) for r in records if r.path.endswith(f"/{name}"))
        assert own == [(k, header, row) for k, row in enumerate(rows, 1)]
        chosen = sorted((r.line, r.cells[0] or "") for r in picked if r.path.endswith(f"/{name}"))
        place = header.index("b") if header else 0
        assert chosen == [(k, row[place] if place < len(row) else "") for k, row in enumerate(rows, 1)]
