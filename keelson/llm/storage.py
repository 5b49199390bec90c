"""Intermediate tables in the session's shared checkpoint folder, and the memory of idle workers."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.tables import work_dir


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet to shared storage and read it back.

    Later steps start from the written files, so neither a second use nor a
    lost executor repeats the work before this point.
    """
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def set_aside(docs: DataFrame, used: Sequence[str]) -> DataFrame:
    """``docs`` with the columns ``used`` and one struct of all others, so that no name can clash with an operator's own."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*[c for c in docs.columns if c in used], (F.struct(*others) if others else F.lit(0)).alias("set_aside"))


def brought_back(docs: DataFrame, columns: Sequence[str], used: Sequence[str]) -> list[Column]:
    """The original ``columns`` of a frame that :func:`set_aside` has changed."""
    return [docs[c] if c in used else docs["set_aside"][c].alias(c) for c in columns]


def shuffle_partitions(frame: DataFrame) -> int:
    """The session's number of shuffle partitions, which grows with the cluster and its data."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


Batches = Iterable[pa.RecordBatch]


def returning_memory(run: Callable[[Batches], Iterator[pa.RecordBatch]]) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, after which the worker gives its unused memory back.

    Python workers wait for the next task with the memory of the last one, beside new workers of
    another stage. Where the C library cannot return memory, nothing happens.
    """

    @functools.wraps(run)
    def wrapped(batches: Batches) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return wrapped
