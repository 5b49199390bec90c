"""Ranked word search: the best documents of a corpus for each text of a query set.

Documents are dealt over blocks. Each block holds, for every query term, the list of its
documents sorted by impact. A query reads its lists in step from the top and keeps a lower
and an upper score for each document met: what it has scored, and what the unread rest of
the lists could still add. It reads on, never looking a document up, until no other document can
reach the best ones and their own scores are final. The winners of all blocks are then merged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.tables import table

#: Maps A-Z to lower case and every ASCII byte that belongs to no term to a space.
_TERM_BYTES = bytes(c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256)).lower()
#: Stands for no term; its entries carry the number of documents and of words.
TOTALS = ""


def term_counts(texts: DataFrame) -> DataFrame:
    """Terms of each text with their frequency: ``row``, ``id``, ``n`` (all its terms), ``term``, ``tf``.

    Takes columns ``row``, ``id`` and ``text``. A term is a run of ASCII letters, digits and other
    characters beyond ASCII, with only A-Z in lower case. A NULL text has none. Entries of the
    term ``TOTALS`` count the texts that have terms (``tf``) and all their terms (``n``).
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Counter(t.as_py().encode().translate(_TERM_BYTES).split()) for t in batch.column("text")]
            sizes = [sum(terms.values()) for terms in found]
            found.append(Counter({TOTALS.encode(): sum(map(bool, sizes))}))
            starts = np.cumsum([0, *map(len, found)]).astype(np.int32)
            terms = pa.array(list(chain.from_iterable(found)), pa.string())
            counts = pa.array(list(chain.from_iterable(terms.values() for terms in found)), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*batch.column("row").to_pylist(), None], pa.int64()),
                    pa.array([*batch.column("id").to_pylist(), None], pa.int64()),
                    pa.array([*sizes, sum(sizes)], pa.int64()),
                    pa.ListArray.from_arrays(starts, terms),
                    pa.ListArray.from_arrays(starts, counts),
                ],
                ["row", "id", "n", "terms", "counts"],
            )

    filled = texts.select("row", F.col("id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lists = filled.mapInArrow(run, "row long, id long, n long, terms array<string>, counts array<long>")
    return lists.select("row", "id", "n", F.inline(F.arrays_zip("terms", "counts")).alias("term", "tf"))


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of ``documents`` for one query, best first, equal scores by smaller number; and their scores.

    Each list holds document numbers and their positive scores for one query term, highest
    score first. Documents that score nothing are left out.
    """
    lower = np.zeros(documents, np.int64)
    met = np.zeros((len(lists), documents), bool)
    open_to = np.ones(documents, bool)  # documents that may still be among the best
    at, step = 0, 256
    while True:
        frontier = np.zeros(len(lists), np.int64)  # the most that an unread entry of each list can add
        for number, (docs, scores) in enumerate(lists):
            read = slice(at, at + step)
            lower[docs[read]] += scores[read]
            met[number, docs[read]] = True
            if at + step < len(docs):
                frontier[number] = scores[at + step]
        at, step = at + step, 2 * step
        least = max(1, np.partition(lower, documents - k)[documents - k]) if documents > k else 1
        left = np.flatnonzero(open_to)
        unread = np.zeros(len(left), np.int64)
        for number in np.flatnonzero(frontier):
            unread += np.where(met[number, left], 0, frontier[number])
        open_to[left[lower[left] + unread < least]] = False
        if not unread[open_to[left]].any():
            break
    found = np.flatnonzero(open_to)
    found = found[np.argsort(-lower[found], kind="stable")][:k]
    return found, lower[found]


def _search_block(k: int):
    """Answers all queries on the documents of one block; query rows have a ``query``, postings a ``row``."""

    def run(block: pa.Table) -> pa.Table:
        asked = block.filter(pa.compute.is_valid(block["query"]))
        held = block.filter(pa.compute.is_valid(block["row"]))
        ids, rows, terms, values = (held[name].to_numpy() for name in ("id", "row", "term_no", "value"))
        order = np.lexsort((rows, ids))
        first = np.diff(rows[order], prepend=-1) != 0
        number = np.empty(len(rows), np.int64)
        number[order] = np.cumsum(first) - 1
        doc_ids = ids[order][first]
        by_impact = np.lexsort((-values, terms))
        terms, values, number = terms[by_impact], values[by_impact], number[by_impact]
        out: list[tuple[np.ndarray, ...]] = []
        queries, query_terms, weights = (asked[name].to_numpy() for name in ("query", "term_no", "value"))
        order = np.argsort(queries, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(queries[order])) + 1):
            starts, ends = (np.searchsorted(terms, query_terms[own], side) for side in ("left", "right"))
            lists = [(number[s:e], values[s:e] * w) for s, e, w in zip(starts, ends, weights[own]) if e > s]
            if lists:
                docs, scores = best_documents(lists, len(doc_ids), k)
                out.append((np.full(len(docs), queries[own[0]]), doc_ids[docs], scores))
        columns = map(np.concatenate, zip(*out)) if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query", "doc_id", "score"), columns)))

    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 20, block_entries: int = 400_000) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns are
    ignored. A score adds, for each term of the query (repeats included), the term's rarity times
    its frequency in the document, damped by the document's length. Scores are whole numbers; equal
    ones rank by ``doc_id``. Fewer than ``k`` documents are returned if fewer have a score above zero,
    none for a query without terms. Repeated rows count as documents, or queries, of their own. A
    document without an id counts in the statistics but is never returned; empty tables give no rows.
    A task searches a block of documents with about ``block_entries`` query terms between them.
    """
    numbered = lambda frame, name: frame.select(F.monotonically_increasing_id().alias("row"), F.col(name).alias("id"), "text")
    asked = stored(term_counts(numbered(queries, "item_id")).where(F.col("term") != TOTALS), "query-terms")
    known = asked.select("term").distinct().select("term", F.monotonically_increasing_id().alias("term_no"))
    known = stored(known.unionByName(docs.sparkSession.createDataFrame([(TOTALS, -1)], "term string, term_no long")), "terms")
    postings = stored(term_counts(numbered(docs, "doc_id")).join(known, "term").drop("term"), "postings")
    total = lambda name: F.coalesce(F.sum(F.when(F.col("term_no") == -1, F.col(name))), F.lit(0))
    documents, words, held = postings.agg(total("tf"), F.greatest(total("n"), F.lit(1)), F.count("*")).first()
    blocks = max(docs.sparkSession.sparkContext.defaultParallelism, -(-held // block_entries))

    length = f"(75 + (25 * n * {documents}L) div {words}L)"
    entries = postings.where("term_no >= 0 AND id IS NOT NULL").select(
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), F.lit(None).cast("long").alias("query"), "row", "id", "term_no",
        F.expr(f"(1000000000 * tf) div (1000 * tf + 12 * {length})").alias("value"),
    )
    rarity = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.count("*") + 1))).alias("rarity")
    weights = postings.where("term_no >= 0").groupBy("term_no").agg(rarity).where("rarity > 0")
    wanted = asked.join(known, "term").join(weights, "term_no")
    everywhere = wanted.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.col("row").alias("query"),
        F.lit(None).cast("long").alias("row"), F.lit(None).cast("long").alias("id"), "term_no", (F.col("tf") * F.col("rarity")).alias("value"),
    )
    found = entries.unionByName(everywhere).groupBy("block").applyInArrow(_search_block(k), "query long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    items = asked.select(F.col("row").alias("query"), F.col("id").alias("item_id")).distinct()
    return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
