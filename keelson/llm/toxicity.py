"""Severity of toxic language by ordinal regression on sparse text features.

A cumulative-link model has one weight per feature and one threshold per step of
severity: the chance of reaching a grade falls with its threshold, while all grades share
the weights. The features of a text are its words and the beginnings of its words, which
also catch inflected forms. The model is trained on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import returning_memory
from keelson.tables import table

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (5, 6, 7)


def features(text: str | None) -> set[str]:
    """Different words of a text in lower case, and their first letters, marked by a final ``-``."""
    words = set(LETTERS.findall((text or "").lower()))
    return words.union(f"{word[:n]}-" for n in STEMS for word in words if len(word) >= n)


@dataclass
class SeverityModel:
    """Shared feature weights and the ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def reaching(self, text: str | None) -> np.ndarray:
        """Probability of at least grade 1, 2, ...; their sum is the expected severity."""
        words = set(LETTERS.findall((text or "").lower()))
        found = words | {f"{word[:n]}-" for n in STEMS for word in words if f"{word[:n]}-" in self.weights and len(word) >= n}
        score = sum(self.weights.get(x, 0.0) for x in found)
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit_cumulative_link(x: np.ndarray, grade: np.ndarray, count: np.ndarray, steps: int = 600, rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model, by gradient descent (Adam).

    ``x`` holds one row per kind of text, ``grade`` counts from 0 and ``count`` says how
    many texts a row stands for. Thresholds are kept in order by learning the logarithms
    of their distances.
    """
    grades = int(grade.max()) + 1
    values = np.zeros(x.shape[1] + grades - 1)
    values[x.shape[1]] = 1.0
    mean, square = np.zeros_like(values), np.zeros_like(values)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -50, 50)))
    for step in range(1, steps + 1):
        w, cuts = values[: x.shape[1]], values[x.shape[1] :]
        thresholds = np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))
        below = np.concatenate((np.zeros((len(x), 1)), sigmoid(thresholds - (x @ w)[:, None]), np.ones((len(x), 1))), axis=1)
        rows = np.arange(len(x))
        high, low = below[rows, grade + 1], below[rows, grade]
        chance = np.maximum(high - low, 1e-12)
        share = count / count.sum() / chance
        up, down = high * (1 - high) * share, low * (1 - low) * share
        by_threshold = np.array([down[grade == k + 1].sum() - up[grade == k].sum() for k in range(grades - 1)])
        by_cut = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate(([1.0], np.exp(cuts[1:])))
        slope = np.concatenate((x.T @ (up - down) + penalty * w, by_cut))
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    cuts = values[x.shape[1] :]
    return values[: x.shape[1]], np.cumsum(np.concatenate((cuts[:1], np.exp(cuts[1:]))))


def train(texts: list[str | None], toxic: list[int], most_features: int = 1000) -> SeverityModel:
    """Fit severity grades to texts with a toxic label.

    Grade 0 is clean. Toxic texts are grade 1, or grade 2 if they hold at least as many
    telling features as half of the toxic texts do. Telling features stand in at least
    four toxic texts and are ten times as frequent there as in clean ones. Without toxic
    texts, every text is clean.
    """
    n_toxic = sum(toxic)
    bad = Counter(x for text, label in zip(texts, toxic) if label for x in features(text))
    bad = {x: n for x, n in bad.items() if n >= 4}
    clean = Counter(x for text, label in zip(texts, toxic) if not label for x in features(text) if x in bad)
    odds = {x: (n / n_toxic) / ((clean[x] + 0.5) / max(1, len(texts) - n_toxic)) for x, n in bad.items()}
    told = sorted((x for x in odds if odds[x] >= 10), key=lambda x: (-bad[x], x))[:most_features]
    if not told:
        return SeverityModel({}, np.array([50.0, 50.0]))
    place = {x: k for k, x in enumerate(told)}
    x = np.zeros((len(texts), len(told)))
    for row, text in enumerate(texts):
        x[row, [place[word] for word in features(text) if word in place]] = 1
    label, hits = np.array(toxic), x.sum(axis=1)
    grade = np.where(label == 0, 0, np.where(hits >= np.median(hits[label == 1]), 2, 1))
    plain = (hits == 0) & (label == 0)  # clean texts without any telling feature are all alike
    kept = np.concatenate((np.flatnonzero(~plain), np.flatnonzero(plain)[:1]))
    count = np.where(plain[kept], plain.sum(), 1)
    weights, thresholds = fit_cumulative_link(x[kept], grade[kept], count)
    return SeverityModel(dict(zip(told, weights.tolist())), thresholds)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str | None], list[int]]:
    """Texts and toxic labels of at most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    return [row["text"] for row in sample], [int(row["toxic"]) for row in sample]


def severity(docs: DataFrame, model: SeverityModel, toxic_from: float = 0.2) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, from 0) and ``toxic``.

    A document is toxic if it reaches grade 1 with a probability of ``toxic_from`` or more.
    NULL and empty texts have no features and count as clean.
    """
    names = [name for name in docs.columns if name not in ("severity", "toxic")]
    docs = docs.select(*names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [model.reaching(text.as_py()) for text in batch.column("text")]
            added = [pa.array([float(p.sum()) for p in reached], pa.float64()), pa.array([bool(p[0] >= toxic_from) for p in reached], pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "severity", "toxic"])

    schema = docs.withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)}).schema
    return docs.mapInArrow(returning_memory(run), schema)


def with_severity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, sample: int = 6000) -> DataFrame:
    """Train on at most ``sample`` rows of ``labelled`` and judge all ``docs``."""
    return severity(docs, train(*labelled_sample(labelled, labels, sample)))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether to reject it."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return with_severity(docs, docs, table(spark, folder, "labels")).select("doc_id", "severity", "toxic")
