"""Order MinHash fingerprints, whose likeness follows the edit distance of texts.

Every character k-mer of a text is numbered by occurrence. For each of many random
orders the few smallest k-mers are picked, put back into the order in which they
stand in the text, and hashed as a tuple. Two texts agree in a tuple only if they share
the k-mers *and* their order, so moved or replaced passages lower the likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import shuffle_partitions
from keelson.tables import table

K, ORDERS, PICKED = 8, 32, 2
_random = np.random.RandomState(7)
_FACTORS = (_random.randint(0, 1 << 31, ORDERS).astype(np.uint32) << 1) | np.uint32(1)
_MASKS = _random.randint(0, 1 << 32, ORDERS, dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def signature(text: str) -> np.ndarray:
    """``ORDERS`` 16-bit tuple hashes of a text; equal texts give equal signatures.

    A text shorter than a k-mer is a single k-mer; an empty text gives all zeros.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    if not len(codes):
        return np.zeros(ORDERS, np.uint16)
    grams, step, factor = codes + np.uint64(1), 1, 0xD6E8FEB86659FD93
    while step < K and len(grams) > step:
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
        step, factor = 2 * step, factor * factor % (1 << 64)
    n = len(grams)
    half = np.uint64(32)  # above it the k-mer's hash, below it its place, so that equal k-mers sort by place
    ordered = np.sort((_mixed(grams) >> half << half) | np.arange(n, dtype=np.uint64))
    places, grams = ordered.astype(np.uint32), ordered >> half
    numbered = grams.astype(np.uint32)
    again = np.flatnonzero(grams[1:] == grams[:-1]) + 1
    if len(again):
        breaks = np.diff(again, prepend=-1) != 1
        runs = np.arange(len(again))
        occurrence = runs - np.maximum.accumulate(np.where(breaks, runs, 0)) + 1
        numbered[again] ^= (_mixed(occurrence.astype(np.uint64)) >> half).astype(np.uint32)

    out = np.empty(ORDERS, np.uint16)
    rows = max(1, (1 << 17) // n)
    for at in range(0, ORDERS, rows):
        ranks = (numbered ^ _MASKS[at : at + rows, None]) * _FACTORS[at : at + rows, None]
        each, picked = np.arange(len(ranks)), []
        for _ in range(min(PICKED, n)):
            picked.append(ranks.argmin(axis=1))
            ranks[each, picked[-1]] = 0xFFFFFFFF
        picked = np.stack(picked, axis=1)
        picked = np.take_along_axis(picked, places[picked].argsort(axis=1), axis=1)
        tuples = np.zeros(len(picked), np.uint64)
        for column in picked.T:
            tuples = _mixed(tuples * np.uint64(31) + numbered[column].astype(np.uint64) + np.uint64(1))
        out[at : at + rows] = (tuples >> np.uint64(40)).astype(np.uint16) | np.uint16(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal tuples, from 0 to 1."""
    return float(np.mean(a == b))


def text_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hex text) of every row's whole ``text``; NULL counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [signature(text.as_py() or "").tobytes().hex() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint string")


def spliced(text: str, following: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


EDITED = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, the text with its last third replaced, and measure how alike they are.

    The replacement is the start of the next document in descending ``doc_id`` (after
    the last one, the first). Rows with equal ids follow each other by text. A NULL text
    counts as empty, and a table with a single row is its own successor.

    Texts are shuffled once, into ranges of ids. A range ends with a copy of the first
    row of the range below it, so that every row meets its successor in its own task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = shuffle_partitions(docs)
    bounds = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts) if parts > 1 else []
    bounds = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<long>")
    ranged = docs.withColumn("part", F.size(F.filter(bounds, lambda b: b < F.col("doc_id"))))
    tops = sorted(ranged.groupBy("part").agg(F.max("doc_id")).collect())
    follows = {top: above for (_, top), (above, _) in zip(tops, tops[1:] + tops[:1])}
    copies = F.array(F.struct(F.col("part").alias("part"), F.lit(0).alias("tail")))
    if follows:
        above = F.create_map(*[F.lit(x) for pair in follows.items() for x in pair])
        copy = F.struct(above[F.col("doc_id")].alias("part"), F.lit(1).alias("tail"))
        copies = F.when(F.col("doc_id").isin(*follows), F.array_append(copies, copy)).otherwise(copies)
    ranges = (
        ranged.select("doc_id", "text", F.explode(copies).alias("at"))
        .select("doc_id", "text", "at.part", "at.tail")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "tail", F.desc("doc_id"), "text")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, part, tail in zip(*(column.to_pylist() for column in batch.columns)):
                own = signature(text)
                if held and held[2] == part:
                    before, old, _, was = held
                    edited = spliced(old, text)
                    new = signature(edited)
                    sha = hashlib.sha256(edited.encode()).hexdigest()
                    rows.append((before, len(old), sha, was.tobytes().hex(), new.tobytes().hex(), likeness(was, new), likeness(was, own)))
                held = None if tail else (doc_id, text, part, own)
            if rows:
                kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                names = [field.split()[0] for field in EDITED.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return ranges.mapInArrow(run, EDITED)


def document_edit_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of all documents and how they react to a replaced last third."""
    return compare_with_edits(table(spark, folder, "documents"))
