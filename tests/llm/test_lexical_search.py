"""Ranked word search against a plain scoring of every document."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from keelson.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, queries, k):
    terms = [TERM.findall((text or "").translate(UPPER)) for _, text in docs]
    n_docs, words = sum(map(bool, terms)), sum(map(len, terms))
    df = collections.Counter(t for own in terms for t in set(own))
    out = []
    for item, text in queries:
        scores = []
        for (doc_id, _), own in zip(docs, terms):
            count, length, score = collections.Counter(own), 75 + (25 * len(own) * n_docs) // max(words, 1), 0
            for t in TERM.findall((text or "").translate(UPPER)):
                if tf := count[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    score += weight * (10**9 * tf // (1000 * tf + 12 * length))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_entries", [400_000, 200])
def test_search_equals_a_plain_ranking(spark, block_entries):
    # Made-up words, common and rare, with copies, ties and odd rows.
    rng = random.Random(3)
    words = ["É", "ß1", *("".join(rng.choices("abcDE", k=rng.randint(1, 4))) for _ in range(150))]
    text = lambda n: rng.choice([" ", ", ", "_"]).join(rng.choices(words, range(len(words), 0, -1), k=n))
    docs = [(k, text(rng.randint(1, 120))) for k in range(700)]
    docs += [(1000 + k, docs[5][1]) for k in range(60)] + [(2000, None), (2001, ""), (2002, "..."), (2003, text(30_000)), (None, docs[5][1]), docs[5]]
    queries = [(k, text(rng.randint(1, 40))) for k in range(25)] + [(50, docs[5][1]), (51, None), (52, "unheard"), (53, "!"), (None, "ß1 É")]
    frame = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, row int").repartition(5)
    asked = spark.createDataFrame([(*row, 1) for row in queries], "item_id long, text string, term int")
    got = [tuple(r) for r in lexical_search.search(frame, asked, 7, block_entries).collect()]
    no_null = lambda rows: sorted(((-1 if r[0] is None else r[0]), *r[1:]) for r in rows)
    assert no_null(got) == no_null(plain_search(docs, [q for q in queries if q[0] is not None], 7) + plain_search(docs, queries[-1:], 7))


def test_search_on_empty_tables_gives_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_lists_that_cannot_matter():
    size = 100_000
    scores = np.where(np.arange(size) < 10, 10**6, 1)

    class Watched(np.ndarray):
        last = 0

        def __getitem__(self, at):
            if isinstance(at, slice):
                Watched.last = max(Watched.last, at.stop)
            return super().__getitem__(at)

    found, total = lexical_search.best_documents([(np.arange(size).view(Watched), scores)], size, 10)
    assert found.tolist() == list(range(10)) and set(total) == {10**6} and Watched.last < size // 10
