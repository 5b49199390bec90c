"""Packing tokenized documents into few sequences of a fixed length.

Each task packs its own pieces best-fit, largest first. Sequences that come out
nearly full are done. The others go up a tree: they are treated as items
themselves, and a few tasks pack them best-fit again, until one task holds all that
is left or a round brings no gain.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.encoding import balanced_batches, text_encoder
from keelson.llm.storage import returning_memory, stored
from keelson.llm.token_counts import tokenizer_path
from keelson.tables import table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item, placed largest first where the least room stays free."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set if some bin has room for exactly r more
    sizes = lengths.tolist()
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = at, capacity - room
        room -= size
        if room:
            with_room[room].append(at)
            rooms |= 1 << room
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Tokenized documents as pieces of at most ``capacity`` ids, each document closed by ``end_id``.

    Only documents over ``capacity`` are cut; their first piece is the shorter one.
    A NULL text counts as empty and gives a single piece with the closing id.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        closing = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            doc_ids, last, ids = batch.column(0).to_pylist(), 0, []

            def close(row: int, ids: list[bytes]) -> None:
                data = b"".join([*ids, closing])
                total = len(data) // 4
                start = 0
                for piece in range(-(-total // capacity)):
                    end = start + ((total - 1) % capacity + 1 if piece == 0 else capacity)
                    rows.append((doc_ids[row], piece, start, end - start, zlib.crc32(data[4 * start : 4 * end])))
                    start = end

            for parts in balanced_batches(text.as_py() for text in batch.column(1)):
                for row, part in parts:
                    if row != last:
                        close(last, ids)
                        last, ids = row, []
                    ids.append(encoder.ids(part).astype("<u4", copy=False).tobytes())
            if batch.num_rows:
                close(last, ids)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(returning_memory(run), PIECES)


def _packed(items: DataFrame, length: str, capacity: int, schema: str, rows: int) -> DataFrame:
    """Adds ``bin``, ``place`` and ``fill`` to items, packing at most ``rows`` of a task together."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 40
        for block in _blocks(batches, rows):
            lengths = block.column(length).to_numpy()
            bins, offsets = best_fit(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)
            added = {"bin": bins + first, "place": offsets, "fill": fill[bins]}
            first += len(fill)
            for name, values in added.items():
                block = block.append_column(name, pa.array(values))
            yield from block.to_batches()

    return items.mapInArrow(returning_memory(run), f"{schema}, bin long, place long, fill long")


def _blocks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= rows:
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
    if sum(x.num_rows for x in held):
        yield pa.Table.from_batches(held).combine_chunks()


def pack(pieces: DataFrame, capacity: int, nearly_full: float = 0.98, rows_per_task: int = 200_000) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` ids.

    Adds ``sequence_id`` (any numbers) and ``offset`` (gapless from 0 within a
    sequence) to the rows of ``pieces``, which must have the columns of
    :func:`token_pieces`. An empty table gives no rows.
    """
    placed = stored(_packed(pieces, "length", capacity, PIECES, rows_per_task), "packed")
    moved = left = None
    waiting = placed.where((F.col("place") == 0) & (F.col("fill") < nearly_full * capacity)).select(
        F.col("bin").alias("item"), F.col("fill").alias("size")
    )
    while (count := waiting.count()) > 1 and count != left:
        left, tasks = count, -(-count // rows_per_task)
        again = stored(_packed(waiting.coalesce(tasks), "size", capacity, "item long, size long", rows_per_task), "packed")
        heads = again.where("place = 0").select("bin", F.col("item").alias("root"), "fill")
        step = again.join(heads.select("bin", "root"), "bin").select("item", "root", "place")
        if moved is None:
            moved = step
        else:
            later = step.select(F.col("item").alias("root"), F.col("root").alias("new"), F.col("place").alias("more"))
            moved = moved.join(later, "root", "left").select(
                "item", F.coalesce("new", "root").alias("root"), (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")
            )
        if tasks == 1:
            break
        waiting = heads.where(F.col("fill") < nearly_full * capacity).select(
            F.col("root").alias("item"), F.col("fill").alias("size")
        )
        waiting = waiting.repartition(max(1, tasks // 8))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if moved is None:
        return placed.select(*columns, F.col("bin").alias("sequence_id"), F.col("place").alias("offset"))
    shifts = moved.select(F.col("item").alias("bin"), "root", F.col("place").alias("shift"))
    return placed.join(shifts, "bin", "left").select(
        *columns,
        F.coalesce("root", "bin").alias("sequence_id"),
        (F.col("place") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize whole documents and pack them; one row per piece with its place."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Training sequences of all documents, one row per piece of a document."""
    return pack_documents(table(spark, folder, "documents"), tokenizer or tokenizer_path(), capacity)
