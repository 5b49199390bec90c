"""Fetching API pages in parallel with a user-supplied fetch function.

The network client (authentication, retries, rate limits) belongs to the
caller; Spark only decides which pages run where. Offset scans become one
task input per planned page, and page chains (scroll tokens, next-page URLs,
has-more flags) run one chain per seed, seeds spread across tasks. Results
are records as JSON text, ready for :func:`keelson.sources.api.unwrap_records`
style parsing.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

PAGE_SCHEMA = "seed string, page_no int, pos int, record string"


def read_pages(
    spark: SparkSession,
    fetch: Callable[[int, int], Iterable[dict]],
    total: int,
    size: int,
    mode: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Every page of an offset or page-number API, fetched in parallel.

    ``fetch(x, size)`` returns the page's records, where ``x`` is the row
    offset (``mode='offset'``) or the 1-based page number (``mode='page'``).
    Pages stop where offset plus rows reaches ``total``. ``partitions`` (default: the
    session's parallelism) bounds the requests that run at the same time.
    """
    import pandas as pd

    n_pages = max(1, -(-total // size)) if total > 0 else 1
    pages = spark.range(0, n_pages, numPartitions=min(n_pages, partitions or spark.sparkContext.defaultParallelism)).select(
        F.col("id").cast("int").alias("page_no")
    )

    def run(batches):
        for pdf in batches:
            for p in pdf["page_no"]:
                x = int(p) * size if mode == "offset" else int(p) + 1
                out = [("", int(p) + 1, i, json.dumps(rec, sort_keys=True)) for i, rec in enumerate(fetch(x, size))]
                yield pd.DataFrame(out, columns=["seed", "page_no", "pos", "record"])

    return pages.mapInPandas(run, PAGE_SCHEMA)


def fetch_per_key(
    seeds: DataFrame,
    seed_col: str,
    fetch: Callable[[str, object], tuple[Iterable[dict], object]],
) -> DataFrame:
    """Follow each seed's page chain until ``fetch`` returns no next token.

    ``fetch(seed, token)`` returns ``(records, next_token)``; the first call
    has ``token=None``. A chain stops on a ``None`` token or an empty page,
    and a token seen before on the same chain ends it (no endless loops).
    Chains of different seeds run in parallel across tasks.
    """
    import pandas as pd

    def run(batches):
        for pdf in batches:
            for seed in pdf[seed_col]:
                token, page, seen = None, 0, set()
                while True:
                    records, nxt = fetch(seed, token)
                    records = list(records)
                    page += 1
                    out = [(str(seed), page, i, json.dumps(r, sort_keys=True)) for i, r in enumerate(records)]
                    yield pd.DataFrame(out, columns=["seed", "page_no", "pos", "record"])
                    if nxt is None or not records or nxt in seen:
                        break
                    seen.add(nxt)
                    token = nxt

    return seeds.select(F.col(seed_col).cast("string").alias(seed_col)).mapInPandas(run, PAGE_SCHEMA)
