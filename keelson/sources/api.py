"""Paged REST responses: unwrapping records, keys, page plans and page chains.

Response bodies are parsed once into Spark's VARIANT type with
``try_parse_json``, which rejects truncated or malformed text as a whole.
Records are the elements of the body's ``results`` array; fields are read
with ``variant_get`` paths, so one scan serves every endpoint's shape.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Record key per endpoint: the primary id field, then the fallback field.
ENDPOINT_KEYS = {
    "recalls": ("recall_number", "product_description"),
    "products": ("product_id", "product_ndc"),
    "reports": ("report_id", "received_date"),
}


def vget(v: Column, path: str, type_: str = "string") -> Column:
    """A typed value at a JSON path of a variant; NULL when missing or not castable."""
    return F.try_variant_get(v, path, type_)


def parse_bodies(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc`` (the parsed body) and ``_results`` (its results array, if any)."""
    doc = F.try_parse_json(F.col(body))
    return responses.withColumn("_doc", doc).withColumn("_results", vget(F.col("_doc"), "$.results", "array<variant>"))


def rejected_bodies(responses: DataFrame) -> DataFrame:
    """Bodies that are not a JSON object with a results array, with a reason."""
    p = parse_bodies(responses)
    reason = F.when(F.col("_doc").isNull(), F.lit("unparseable_body")).otherwise(F.lit("no_results_array"))
    return p.filter(F.col("_results").isNull()).select("response_id", "status_code", reason.alias("_reason"))


def keyless_records(records: DataFrame) -> DataFrame:
    """Records of :func:`unwrap_records` with neither key, by response and position."""
    return records.filter(F.col("record_key").isNull()).select("response_id", "pos", F.lit("missing_key").alias("_reason"))


def key_candidates(endpoint: Column, rec: Column, keys: Mapping[str, Sequence[str]] = ENDPOINT_KEYS) -> tuple[Column, Column]:
    """The primary and fallback key values of a record, chosen by endpoint."""
    primary = F.lit(None).cast("string")
    fallback = F.lit(None).cast("string")
    for ep, (p, f) in keys.items():
        primary = F.when(endpoint == ep, vget(rec, f"$.{p}")).otherwise(primary)
        fallback = F.when(endpoint == ep, vget(rec, f"$.{f}")).otherwise(fallback)
    return primary, fallback


def unwrap_records(responses: DataFrame, keep: Sequence[str] = ("response_id", "endpoint", "fetched_at")) -> DataFrame:
    """One row per element of each fitting body's results array (repeats kept).

    Columns: ``keep``, ``pos`` (0-based), ``rec`` (the record as a variant),
    ``record_key`` and ``key_source`` (``primary``/``fallback``; NULL when
    neither candidate is present and non-empty).
    """
    p = parse_bodies(responses).filter(F.col("_results").isNotNull())
    rows = p.select(*keep, F.posexplode("_results").alias("pos", "rec"))
    primary, fallback = key_candidates(F.col("endpoint"), F.col("rec"))
    usable_p, usable_f = F.when(primary != "", primary), F.when(fallback != "", fallback)
    return rows.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "rec",
        F.coalesce(usable_p, usable_f).alias("record_key"),
        F.when(usable_p.isNotNull(), F.lit("primary")).when(usable_f.isNotNull(), F.lit("fallback")).alias(
            "key_source"
        ),
    )


def latest_records(records: DataFrame, key: Sequence[str] = ("endpoint", "record_key")) -> DataFrame:
    """Keep one copy per key: latest ``fetched_at``, then greatest ``response_id``, then later ``pos``.

    ``max_by`` is a partial aggregate: each task reduces its copies of a key
    before the shuffle, so a record repeated on many pages costs one row.
    Records without a key are left out (see :func:`keyless_records`).
    """
    order = F.struct("fetched_at", "response_id", "pos")
    cols = [c for c in records.columns if c not in key]
    kept = records.filter(F.col("record_key").isNotNull()).groupBy(*key).agg(
        F.max_by(F.struct(*cols), order).alias("_k")
    )
    return kept.select(*key, "_k.*")


def endpoint_records(responses: DataFrame, endpoint: str, by: str | None = None) -> DataFrame:
    """Kept (de-duplicated) records of one endpoint.

    ``by`` keys on one field instead of the primary/fallback record key.
    """
    recs = unwrap_records(responses.filter(F.col("endpoint") == endpoint))
    if by is not None:
        k = vget(F.col("rec"), f"$.{by}")
        recs = recs.withColumn("record_key", F.when(k != "", k))
    return latest_records(recs)


def has_cursor_param(url: Column, name: str = "cursor") -> Column:
    return url.rlike(f"[?&]{name}=")


def paged_scan_plan(responses: DataFrame) -> DataFrame:
    """Offsets to request for each first page: ``0, L, 2L, ...`` while below the total.

    A first page has status 200, no cursor parameter and a ``meta`` object;
    a total of 0 plans only offset 0.
    """
    p = parse_bodies(responses).filter(
        (F.col("status_code") == 200) & ~has_cursor_param(F.col("request_url"))
    )
    meta = vget(F.col("_doc"), "$.meta", "variant")
    lim, tot = vget(F.col("_doc"), "$.meta.limit", "bigint"), vget(F.col("_doc"), "$.meta.total", "bigint")
    firsts = p.filter(meta.isNotNull() & F.startswith(F.schema_of_variant(meta), F.lit("OBJECT"))).select(
        "response_id", "endpoint", "seed_key", lim.alias("_l"), tot.alias("_t")
    )
    offsets = F.when(
        (F.col("_l") > 0) & (F.col("_t") > 0), F.sequence(F.lit(0).cast("bigint"), F.col("_t") - 1, F.col("_l"))
    ).otherwise(F.array(F.lit(0).cast("bigint")))
    return firsts.select("response_id", F.explode(offsets).alias("skip"), "endpoint", "seed_key")


def page_requests(responses: DataFrame) -> DataFrame:
    """One row per page URL that was requested or that a readable body links to.

    ``answered`` tells whether any readable response came; ``attempts`` counts the
    responses. ``last_status``, ``endpoint`` and ``seed_key`` are those of the latest
    response or, for a URL never requested, of the latest one that links to it (with a
    NULL status).
    """
    readable = F.col("_results").isNotNull()
    asked = F.struct(
        F.col("request_url").alias("url"), F.lit(True).alias("is_response"), readable.alias("answered"), F.col("status_code").alias("status")
    )
    linked = F.struct(
        F.when(readable, vget(F.col("_doc"), "$.next_page_url")).alias("url"), F.lit(False).alias("is_response"),
        F.lit(False).alias("answered"), F.lit(None).cast("int").alias("status"),
    )
    rows = parse_bodies(responses).select("response_id", "fetched_at", "endpoint", "seed_key", F.inline(F.array(asked, linked)))
    latest = F.max_by(F.struct("endpoint", "seed_key", "status"), F.struct("is_response", "fetched_at", "response_id"))
    known = rows.filter(F.col("url") != "").groupBy("url").agg(
        latest.alias("_last"), F.count(F.when(F.col("is_response"), 1)).alias("attempts"), F.max("answered").alias("answered")
    )
    return known.select(
        F.col("url").alias("request_url"), "_last.endpoint", "_last.seed_key", "attempts",
        F.col("_last.status").cast("int").alias("last_status"), "answered",
    )


def page_links(responses: DataFrame) -> DataFrame:
    """Each response's successor: the response whose URL equals its ``next_page_url``.

    Several candidates: earliest ``fetched_at``, then smallest ``response_id``.
    Unparseable bodies and missing links have no successor.
    """
    p = parse_bodies(responses).select(
        "response_id", vget(F.col("_doc"), "$.next_page_url").alias("_next")
    ).filter(F.col("_next").isNotNull())
    targets = responses.groupBy("request_url").agg(
        F.min_by("response_id", F.struct("fetched_at", "response_id")).alias("next_id")
    )
    return p.join(targets, p["_next"] == targets["request_url"]).select("response_id", "next_id")


def follow_chains(responses: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Walk each chain from its first page (a URL without a cursor parameter).

    One row per visited response: ``start_id, response_id, hop, seed_key``.
    Links are doubled in each round: with links that span n hops, the first n
    pages of a chain lead to its next n, so a chain of 1,000 pages takes ten
    rounds. A response already on a chain keeps its first hop, and chains end
    when a round adds nothing, so cycles terminate. Each round is checkpointed
    to the session's reliable checkpoint folder.
    """
    links = page_links(responses).checkpoint()
    visited = responses.filter(~has_cursor_param(F.col("request_url"))).select(
        F.col("response_id").alias("start_id"), "response_id", F.lit(0).alias("hop")
    ).distinct().checkpoint()
    span, known = 1, visited.count()
    while max_hops is None or span <= max_hops:
        ahead = visited.join(links, "response_id").select(
            "start_id", F.col("next_id").alias("response_id"), (F.col("hop") + span).alias("hop")
        )
        visited = visited.unionByName(ahead).groupBy("start_id", "response_id").agg(F.min("hop").alias("hop")).checkpoint()
        before, known = known, visited.count()
        if known == before:
            break
        onward = links.select(F.col("response_id").alias("next_id"), F.col("next_id").alias("_far_id"))
        links = links.join(onward, "next_id").select("response_id", F.col("_far_id").alias("next_id")).checkpoint()
        span *= 2
    if max_hops is not None:
        visited = visited.filter(F.col("hop") <= max_hops)
    seeds = responses.select("response_id", "seed_key")
    return visited.join(seeds, "response_id").select("start_id", "response_id", F.col("hop").cast("int"), "seed_key")
