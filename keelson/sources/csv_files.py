"""Large CSV files, read by many tasks even where quoted cells span lines.

A task that starts in the middle of a file cannot see whether it starts inside a quoted
cell. So the files are read twice. The first pass notes, for each block of a file, how it ends for either
start, and a walk over the blocks of each file then settles how each one starts. The second
pass parses the blocks. A record that crosses blocks is put together from its pieces.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.tables import stored

_CELL = r'(?:"(?:[^"]|"")*+"[^,]*+|[^",][^,]*+)?+'
#: The rest of a line that starts outside quotes and ends inside them.
_LEFT_OPEN = re.compile(rf'(?:{_CELL},)*+"(?:[^"]|"")*+\Z')
#: The rest of a quoted cell, up to the comma after it.
_CLOSING = re.compile(r'(?:[^"]|"")*+"[^,]*+(,|\Z)')
BLOCK = "path string, start long, open_after_closed boolean, open_after_open boolean, n_after_closed long, n_after_open long, header array<string>"
ENTRY = "path string, start long, opened boolean, first_record long, header array<string>"


def ends_open(line: str, opened: bool) -> bool:
    """Whether a quoted cell is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return opened
    if not opened:
        return _LEFT_OPEN.match(line) is not None
    closing = _CLOSING.match(line)
    return closing is None or (closing[1] == "," and _LEFT_OPEN.match(line, closing.end()) is not None)


def csv_records(spark: SparkSession, path: str, name_glob: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Data records of the CSV files under ``path``: ``path``, ``line`` (from 1), ``header`` and ``cells``.

    With ``columns``, ``cells`` holds the cells under these names, NULL where a file has no
    such column, and ``header`` is left out. Records are those of Python's ``csv`` module: quoted cells
    may hold commas, line breaks and doubled quotes. Blank lines, empty files and byte-order marks are skipped. A
    header must end within the first block of its file, else reading fails.
    """
    # The size of the blocks must not follow the number of executors between the two passes.
    session = spark.newSession()
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    reader = session.read.option("recursiveFileLookup", True).option("lineSep", "\n")
    lines = (reader.option("pathGlobFilter", name_glob) if name_glob else reader).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.make_valid_utf8("value").alias("line")
    )
    blocks = lines.mapInArrow(_scan_blocks, BLOCK).groupBy("path").applyInArrow(_settle_blocks, ENTRY)
    blocks = stored(blocks, "csv-blocks")
    placed = lines.withColumn("at", F.monotonically_increasing_id()).join(blocks, ["path", "start"])
    ordered = placed.select("path", "start", "line", "opened", "first_record", "header", "at").sortWithinPartitions("path", "start", "at")

    cells = "array<string>"
    schema = f"path string, line long, header {cells}, cells {cells}, start long, piece string"
    wanted = None if columns is None else list(columns)
    read = ordered.drop("at").mapInArrow(lambda batches: _parse_blocks(batches, wanted), schema)
    # Few records cross blocks, but telling them apart takes the whole pass, so its result is kept.
    read = stored(read, "csv-records")
    whole = read.where(F.col("piece").isNull())
    pieces = read.where(F.col("piece").isNotNull()).groupBy("path", "line").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "piece"))), lambda p: p["piece"]), "\n").alias("piece"),
        F.first("header").alias("header"),
    )
    joined = pieces.select("path", "line", "header", "piece").mapInArrow(lambda batches: _parse_pieces(batches, wanted), schema)
    out = whole.unionAll(joined).where(F.col("cells").isNotNull())
    return out.select("path", "line", *([] if columns is not None else ["header"]), "cells")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)


def _file_lines(start: int, lines: Iterator[str]) -> Iterator[str]:
    """The lines of a block, without the byte-order mark of its file."""
    for line in lines:
        yield line.removeprefix("﻿") if start == 0 else line
        break
    yield from lines


def _reader(lines: Iterable[str]) -> Iterator[list[str]]:
    csv.field_size_limit((1 << 31) - 1)
    return csv.reader(f"{line}\n" for line in lines)


def _scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each block ends, and how many records begin in it, for either way to start."""
    out = []
    for (path, start), rows in groupby(_rows(batches), itemgetter(0, 1)):
        opened, begun, first, header = [False, True], [0, 0], [], None
        for line in _file_lines(start, map(itemgetter(2), rows)):
            if start == 0 and header is None and (first or line.strip("\r")):
                first.append(line)
            for k in (0, 1):
                begun[k] += not opened[k] and line not in ("", "\r")
            if '"' in line:
                opened = [ends_open(line, was) for was in opened]
            if first and header is None and not opened[0]:
                header = next(_reader(first))
        if first and header is None:
            raise ValueError(f"the header of {path} does not end within its first block")
        out.append((path, start, *opened, *begun, header))
    if out:
        yield _batch(out, BLOCK)


def _settle_blocks(blocks: pa.Table) -> pa.Table:
    """How each block of one file starts, and the number of the first record that begins in it."""
    opened, number, header, out = False, 0, None, []
    for row in sorted(blocks.to_pylist(), key=itemgetter("start")):
        header = row["header"] or header
        out.append((row["path"], row["start"], opened, number, header))
        number += row["n_after_open" if opened else "n_after_closed"]
        opened = row["open_after_open" if opened else "open_after_closed"]
    return pa.Table.from_batches([_batch(out, ENTRY)])


def _picked(cells: list[str], header: list[str], wanted: list[str] | None) -> list[str | None]:
    if wanted is None:
        return cells
    places = [header.index(name) if name in header else len(cells) for name in wanted]
    return [cells[k] if k < len(cells) else None for k in places]


def _parse_blocks(batches: Iterable[pa.RecordBatch], wanted: list[str] | None) -> Iterator[pa.RecordBatch]:
    """The records that lie within one block, and the pieces of those that do not."""

    def records() -> Iterator[tuple]:
        for (path, start, opened, number, header), rows in groupby(_rows(batches), lambda r: (r[0], r[1], *r[3:])):
            lines = _file_lines(start, map(itemgetter(2), rows))
            if opened:
                piece = []
                for line in lines:
                    piece.append(line)
                    if not (opened := ends_open(line, opened)):
                        break
                yield path, number - 1, header, None, start, "\n".join(piece)
            held: list[str] = []
            state = [False]

            def tracked(lines: Iterator[str] = lines, held: list[str] = held, state: list[bool] = state) -> Iterator[str]:
                for line in lines:
                    held.append(line)
                    state[0] = ends_open(line, state[0])
                    yield line

            for cells in _reader(tracked()):
                if state[0]:  # the block ends inside a cell
                    yield path, number, header, None, start, "\n".join(held)
                elif cells and number:
                    yield path, number, None if wanted else header, _picked(cells, header, wanted), start, None
                number += bool(cells)
                held.clear()

    yield from _in_batches(records())


def _parse_pieces(batches: Iterable[pa.RecordBatch], wanted: list[str] | None) -> Iterator[pa.RecordBatch]:
    """Records put together from their pieces."""
    rows = ((path, line, header, next(_reader(piece.split("\n"))), None, None) for path, line, header, piece in _rows(batches))
    yield from _in_batches((*row[:3], _picked(row[3], row[2], wanted), *row[4:]) for row in rows)


def _in_batches(rows: Iterator[tuple], size: int = 8192) -> Iterator[pa.RecordBatch]:
    cells = "array<string>"
    while some := list(islice(rows, size)):
        yield _batch(some, f"path string, line long, header {cells}, cells {cells}, start long, piece string")


_ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "array<string>": pa.list_(pa.string())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = pa.schema([(name, _ARROW[kind]) for name, kind in (column.split() for column in schema.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(zip(*rows), fields)], schema=fields)
