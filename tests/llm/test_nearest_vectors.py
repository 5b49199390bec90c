"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, cell string"


def plain_nearest(rows, query_ids, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    out = {}
    for query in query_ids:
        scores = (vectors * vectors[ids == query][0]).sum(axis=1)
        best = [at for at in np.lexsort((ids, -scores)) if ids[at] != query][:k]
        out[query] = [(int(ids[at]), float(scores[at])) for at in best]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_chi_square_quantiles():
    assert nearest_vectors.chi_square_quantile(8, 0.95) == pytest.approx(15.5073, abs=1e-3)
    assert nearest_vectors.chi_square_quantile(2, 0.5) == pytest.approx(2 * math.log(2))


def test_clustered_vectors_are_found_with_few_misses(spark):
    rng = np.random.RandomState(1)
    centres = rng.normal(size=(40, 24)) * 3
    vectors = centres[rng.randint(0, 40, 6000)] + rng.normal(size=(6000, 24)) * rng.choice([0.3, 1.0], (6000, 1))
    vectors[5000:] = vectors[4999]  # many copies of one vector
    rows = [(k, v.astype(np.float32).tolist(), "clash") for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = found(nearest_vectors.nearest(frame, frame.where("vec_id % 20 = 0"), 10, cell_rows=500))
    want = plain_nearest(rows, range(0, 6000, 20), 10)
    assert got.keys() == want.keys()
    hits = [len(set(got[q]) & set(want[q])) / 10 for q in want]
    assert np.mean(hits) >= 0.9
    assert all(got[q] == want[q] for q in range(5000, 6000, 20))


def test_few_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (20, [0.0, 0.0]), (40, None), (60, [nan, 1.0]), (80, [None, 1.0]), (100, [inf, 1.0]), (120, [1.0]), (7, [3.0, -1.0])]
    rows += [(9, [3.0, -1.0]), (140, [-1.0, -1.0]), (None, [9.0, 9.0]), *[(0, [1.0, 2.0])] * 30, (11, [])]
    frame = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    got = found(nearest_vectors.nearest(frame, frame.where("vec_id % 20 = 0"), 3))
    assert got == {0: [(7, 1.0), (9, 1.0), (140, -3.0)], 140: [(7, -2.0), (9, -2.0), (0, -3.0)]}
    assert nearest_vectors.nearest(frame.limit(0), frame).count() == nearest_vectors.nearest(frame, frame.limit(0)).count() == 0
    doubles = frame.withColumn("embedding", F.col("embedding").cast("array<double>"))
    assert found(nearest_vectors.nearest(doubles, frame.where("vec_id = 0"), 1)) == {0: [(7, 1.0)]}
