"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles, so texts that share most shingles differ in few bits. To find all
fingerprints within ``max_bits`` of each other without comparing all pairs,
the 64 bits are cut into three segments: two fingerprints at most
``max_bits`` apart agree in some segment up to a small radius. Every
fingerprint is listed in a table under each of its segments, looks up the small
Hamming ball around each segment, and each match is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.components import connected_components
from keelson.llm.storage import returning_memory, stored
from keelson.tables import table

SEED = 42
SEGMENT_BITS = (22, 21, 21)


def simhash(text: str | None, words_per_shingle: int = 4) -> int:
    """SimHash of a text as a signed 64-bit integer; zero for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle takes is one shingle.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    shingles = max(1, len(words) - words_per_shingle + 1)
    spans = zip(starts[:shingles].tolist(), (ends[-shingles:] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in spans), np.uint64, shingles)
    set_in = np.zeros(64, np.int64)
    for at in range(0, shingles, 1 << 16):
        rows = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > shingles, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) of every row's whole ``text``; a NULL text counts as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        returning_memory(run), "doc_id long, fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = 4, max_bits: int = 4, bucket_rows: int = 20_000
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest ``doc_id`` reachable, itself included. Texts
    without words have fingerprint zero and are linked like any other. An empty
    table gives no rows. Only distinct fingerprints enter the search, so a text
    copied a million times costs one row there. A table entry shared by more than
    ``bucket_rows`` fingerprints is split into blocks, and every pair of blocks is
    compared by a task of its own.
    """
    prints = stored(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(_links(distinct, max_bits, bucket_rows))
    labels = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _links(distinct: DataFrame, max_bits: int, bucket_rows: int) -> DataFrame:
    """Enough verified links between nodes to connect all fingerprints at most ``max_bits`` apart."""
    entries = distinct.withColumn("entry", F.explode(F.array_compact(F.array(*_table_and_probe_entries(max_bits)))))
    crowded = entries.groupBy("entry").count().where(F.col("count") > bucket_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / bucket_rows), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    tasks = (
        entries.join(crowded, "entry", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("bucket", F.xxhash64("entry", F.least("own", "other"), F.greatest("own", "other")))
    )
    sorted_buckets = tasks.select("bucket", "fingerprint", "node").repartition("bucket").sortWithinPartitions("bucket")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, prints, nodes in _whole_buckets(batches):
            a, b = _spanning_links(bucket, prints.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    return sorted_buckets.mapInArrow(returning_memory(run), "a long, b long")


def _table_and_probe_entries(max_bits: int) -> list[Column]:
    """Segment values of ``fingerprint`` and of the small Hamming balls around them.

    With ``max_bits = q * segments + r``, the first ``r + 1`` segments need radius
    ``q`` and the others ``q - 1``. Of two values that differ in one bit, only the
    one with a zero there looks up the other, which halves the look-ups.
    """
    radius, rest = divmod(max_bits, len(SEGMENT_BITS))
    out, shift = [], 0
    for k, width in enumerate(SEGMENT_BITS):
        value = F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1))
        entry = lambda v, k=k: F.shiftleft(v, 2).bitwiseOR(F.lit(k))
        for distance in range((radius if k <= rest else radius - 1) + 1):
            for bits in combinations(range(width), distance):
                flip = sum(1 << b for b in bits)
                looked_up = entry(value.bitwiseXOR(F.lit(flip)))
                first_is_zero = value.bitwiseAND(F.lit(1 << bits[0])) == 0 if bits else F.lit(True)
                out.append(F.when(first_is_zero, looked_up))
        shift += width
    return out


def _whole_buckets(batches: Iterable[pa.RecordBatch], rows: int = 200_000) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted rows in blocks of about ``rows`` that never cut a bucket."""
    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append(tuple(column.to_numpy() for column in batch.columns))
        if sum(len(x[0]) for x in held) >= rows:
            block = tuple(map(np.concatenate, zip(*held)))
            cut = int(np.searchsorted(block[0], block[0][-1]))
            if cut:
                yield tuple(x[:cut] for x in block)
            held = [tuple(x[cut:] for x in block)]
    if held and len(held[0][0]):
        yield tuple(map(np.concatenate, zip(*held)))


def _spanning_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int, small: int = 32) -> tuple[np.ndarray, ...]:
    """Row pairs that connect all prints of a bucket within ``max_bits``, without every pair of a dense group."""
    starts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(bucket)])))
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    row = np.flatnonzero((size_of > 1) & (size_of <= small))
    for step in range(1, small):
        row = row[row + step < len(bucket)]
        row = row[bucket[row] == bucket[row + step]]
        if not len(row):
            break
        near = row[np.bitwise_count(prints[row] ^ prints[row + step]) <= max_bits]
        left.append(near)
        right.append(near + step)
    for start, size in zip(starts[sizes > small], sizes[sizes > small]):
        waiting = np.arange(start, start + size)
        while len(waiting):
            reached, waiting = [waiting[0]], waiting[1:]
            while reached and len(waiting):
                at = reached.pop()
                near = np.bitwise_count(prints[waiting] ^ prints[at]) <= max_bits
                found, waiting = waiting[near], waiting[~near]
                left.append(np.full(len(found), at))
                right.append(found)
                reached.extend(found.tolist())
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    a, b = np.concatenate(left), np.concatenate(right)
    differ = prints[a] != prints[b]
    return a[differ], b[differ]


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
