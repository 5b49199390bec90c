"""Removing word passages that already stand earlier in the corpus.

Every document is cut into non-overlapping blocks, short enough that any passage of
``window`` words holds a whole one. These blocks are the index, and every rolling
window of the same length probes it. A passage can only repeat if one of its blocks
is found elsewhere, so only the surroundings of such hits are compared in full and
extended to maximal repeats.

All comparisons run on 64-bit hashes of word sequences. They travel between tasks as packed
arrays, one row per task and hash range, in which a sequence that a task saw a
million times stands once or twice; no task ever gathers all places of a frequent passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import brought_back, returning_memory, set_aside, shuffle_partitions
from keelson.tables import table

FACTOR = np.uint64(0xD6E8FEB86659FD93)
CHUNK_WORDS = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hash of each word; words are runs without ASCII white space."""
    import xxhash

    words = (text or "").encode().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each place; empty if there are fewer."""
    count = max(0, len(words) - width + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(width):
        hashes = hashes * FACTOR + words[k : k + count]
    return _mixed(hashes)


def _by_range(ranges: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Packed columns of each hash range, from rows sorted by range."""
    starts = np.flatnonzero(np.diff(ranges, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(ranges)]):
        yield int(ranges[start]), [column[start:end].tobytes() for column in columns]


def _joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _repeated_blocks(docs: DataFrame, block: int, ranges: int) -> DataFrame:
    """``doc_id`` and ``place`` of index blocks whose words also stand somewhere else.

    Only 32 bits of a hash are sent within its range, so a few blocks are found by
    chance; the full comparison that follows sorts them out.
    """

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _chunks(batches):
            grams = [sequence_hashes(w, block) for w in words]
            anchors = np.concatenate([g[::block] for g in grams])
            doc = np.repeat(ids, [len(g[::block]) for g in grams])
            place = np.concatenate([np.arange(0, len(g), block, dtype=np.uint32) for g in grams])
            shift, mask = np.uint64(32), np.uint64(0xFFFFFFFF)
            key = lambda h: ((h >> shift) % np.uint64(ranges)) << shift | h & mask
            probes = np.sort(key(np.concatenate(grams)))
            probes = np.delete(probes, np.flatnonzero(probes[2:] == probes[:-2]) + 2)  # twice says as much as often
            rows: dict[int, list] = {r: [x, None, None, None] for r, (x,) in _by_range((probes >> shift).astype(np.int64), probes.astype("<u4"))}
            anchors = key(anchors)
            order = np.argsort(anchors)
            anchors = anchors[order]
            for r, packed in _by_range((anchors >> shift).astype(np.int64), anchors.astype("<u4"), doc[order], place[order]):
                rows[r][1:] = packed
            if rows:
                columns = [pa.array(list(rows), pa.int32()), *[pa.array(c, pa.binary()) for c in zip(*rows.values())]]
                yield pa.RecordBatch.from_arrays(columns, ["range", "probes", "anchors", "docs", "places"])

    def match(rows: pa.Table) -> pa.Table:
        probes = np.sort(_joined(rows["probes"], "<u4"))
        twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
        anchors = _joined(rows["anchors"], "<u4")
        found = np.flatnonzero(np.isin(anchors, twice))
        docs, places = _joined(rows["docs"], "<i8")[found], _joined(rows["places"], "<u4")[found]
        return pa.table({"doc_id": docs, "place": places.astype(np.int32)})

    sent = docs.select("doc_id", "text").mapInArrow(returning_memory(send), "range int, probes binary, anchors binary, docs binary, places binary")
    return sent.groupBy("range").applyInArrow(match, "doc_id long, place int")


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and word hashes of documents, about ``CHUNK_WORDS`` words at a time."""
    ids, words, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            words.append(word_hashes(text.as_py()))
            held += len(words[-1])
            if held >= CHUNK_WORDS:
                yield np.array(ids, np.int64), words
                ids, words, held = [], [], 0
    if ids:
        yield np.array(ids, np.int64), words


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts rows by hash and place; returns the order and which rows have an equal hash at an earlier place."""
    order = np.lexsort((starts, docs, hashes))
    h, d, s = hashes[order], docs[order], starts[order]
    new = np.concatenate(([True], h[1:] != h[:-1]))[: len(h)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(h)), 0))
    return order, (d != d[first]) | (s != s[first])


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """``doc_id``, ``first`` and ``last``: starts of consecutive windows whose words already start earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same one.
    """
    block, ranges = (window + 1) // 2, 4 * shuffle_partitions(docs)
    anchors = _repeated_blocks(docs, block, ranges).groupBy("doc_id").agg(F.collect_list("place").alias("_places"))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for doc_id, text, places in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("_places")):
                words = word_hashes(text.as_py() if places.is_valid else None)
                count = len(words) - window + 1
                if not places.is_valid or count <= 0:
                    continue
                places = places.values.to_numpy()
                near = np.zeros(count + 1, np.int64)
                np.add.at(near, np.clip(places - (window - block), 0, count), 1)
                np.add.at(near, np.clip(places + 1, 0, count), -1)
                starts = np.flatnonzero(np.cumsum(near[:-1]))
                if not len(starts):
                    continue
                # Neighbouring windows mostly share their smallest block hash and so stay in one range.
                grams = sequence_hashes(words, block)
                smallest = np.lib.stride_tricks.sliding_window_view(grams, window - block + 1).min(axis=1)[starts]
                held.append((sequence_hashes(words, window)[starts], np.full(len(starts), doc_id), starts, (_mixed(smallest) % np.uint64(ranges)).astype(np.int64)))
            if sum(len(x[0]) for x in held) >= CHUNK_WORDS:
                yield pack(held)
                held = []
        if held:
            yield pack(held)

    def pack(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        hashes, docs, starts, where = map(np.concatenate, zip(*held))
        order, later = _later(hashes, docs, starts)
        rows: dict[int, list] = {}
        for known, part in ((False, order[~later]), (True, order[later])):
            part = part[np.lexsort((starts[part], docs[part], where[part]))]
            for r, packed in _by_range(where[part], hashes[part], docs[part], starts[part].astype("<u4")):
                rows.setdefault(r, [None] * 5)[3 * known : 3 * known + 3 - known] = packed[known:]
        columns = [pa.array(list(rows), pa.int32()), *[pa.array(c, pa.binary()) for c in zip(*rows.values())]]
        return pa.RecordBatch.from_arrays(columns, ["range", "hashes", "docs", "starts", "known_docs", "known_starts"])

    def match(rows: pa.Table) -> pa.Table:
        hashes, docs, starts = _joined(rows["hashes"], "<u8"), _joined(rows["docs"], "<i8"), _joined(rows["starts"], "<u4")
        order, later = _later(hashes, docs, starts)
        docs = np.concatenate((docs[order[later]], _joined(rows["known_docs"], "<i8")))
        starts = np.concatenate((starts[order[later]], _joined(rows["known_starts"], "<u4"))).astype(np.int64)
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        breaks = np.flatnonzero((docs[1:] != docs[:-1]) | (starts[1:] > starts[:-1] + 1))
        begin, end = np.concatenate(([0], breaks + 1))[: len(docs)], np.concatenate((breaks, [len(docs) - 1]))[: len(docs)]
        return pa.table({"doc_id": docs[begin], "first": starts[begin].astype(np.int32), "last": starts[end].astype(np.int32)})

    near = docs.join(anchors, "doc_id", "left")  # the same shuffle of texts serves the removal afterwards
    sent = near.mapInArrow(returning_memory(send), "range int, hashes binary, docs binary, starts binary, known_docs binary, known_starts binary")
    return sent.groupBy("range").applyInArrow(match, "doc_id long, first int, last int")


def without_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with every word removed that lies in a window of ``window`` words found earlier.

    Adds ``n_words`` and ``n_removed``, in place of columns with these names. A changed text keeps its other words, one space
    apart; an unchanged one stays as it is. Windows are judged on the input, so of several
    copies only the earliest stays whole. ``doc_id`` must be unique: rows that share one
    count as one place and lose the same words. A NULL text has no words and stays NULL.
    """
    used, columns = ("doc_id", "text"), [c for c in docs.columns if c not in ("n_words", "n_removed")]
    docs = set_aside(docs.select(*[f"`{c}`" for c in columns]), used)
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long")).withColumn("text", F.col("text").cast("string"))
    spans = repeated_spans(docs, window).groupBy("doc_id").agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))
    joined = docs.join(spans, "doc_id", "left")
    kept = [field for field in joined.schema.fields if field.name not in ("_first", "_last")]
    names = [field.name for field in kept]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, first, last in zip(*(batch.column(name) for name in ("text", "_first", "_last"))):
                text = text.as_py()
                words = (text or "").encode().split()
                counts.append(len(words))
                if first.is_valid:
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, first.values.to_numpy(), 1)
                    np.add.at(gone, np.minimum(last.values.to_numpy() + window, len(words)), -1)
                    stays = (np.cumsum(gone[:-1]) == 0).tolist()
                    text = b" ".join(w for w, stay in zip(words, stays) if stay).decode()
                    removed.append(len(words) - sum(stays))
                else:
                    removed.append(0)
                texts.append(text)
            columns = [pa.array(texts, pa.string()) if name == "text" else batch.column(name) for name in names]
            columns += [pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_words", "n_removed"])

    schema = joined.select(*names).withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    result = joined.mapInArrow(returning_memory(cut), schema)
    return result.select(*brought_back(result, columns, used), "n_words", "n_removed")


def length_if_cut() -> Column:
    """Characters of a text that lost words, else the value of ``n_chars``."""
    return F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and a digest of the words that stay."""
    docs = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.array_join(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), " ")
    text = F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.coalesce(words, F.lit("")))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(text, 256).alias("kept_sha256"))
