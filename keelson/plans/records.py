"""Column jobs over source tables: hashes, codecs, features, defaults, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.functions import columns as FN
from keelson.operators import documents as D
from keelson.operators import schema as S
from keelson.sources.replica import sync_step
from keelson.tables import table, work_dir

HASHED_COLUMNS = ["email", "first_name", "last_name", "row_id", "status"]


def row_hash_keys(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-1 of each source row's sorted-key JSON text, as a surrogate key."""
    rows = table(spark, folder, "source_rows").select(*HASHED_COLUMNS)
    return FN.with_row_hash(rows, HASHED_COLUMNS).select("row_id", "row_hash")


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Signup date parsed into date, year, month and weekday."""
    rows = table(spark, folder, "source_rows").select("row_id", "signup_date")
    return FN.with_date_features(rows, "signup_date").select("row_id", "parsed_date", "year", "month", "weekday")


def count_features(spark: SparkSession, folder: str) -> DataFrame:
    """Total of visit, purchase and refund counts, and a flag for each."""
    rows = table(spark, folder, "source_rows").select("row_id", "visits", "purchases", "refunds")
    return FN.with_count_features(rows, ["visits", "purchases", "refunds"]).select(
        "row_id", "total_events", "has_visits", "has_purchases", "has_refunds"
    )


def base64_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Notes encoded as base64 and decoded back."""
    rows = table(spark, folder, "source_rows").select("row_id", "notes")
    enc = rows.withColumn("notes_b64", FN.base64_text(F.col("notes")))
    return enc.select("row_id", "notes_b64", FN.unbase64_text(F.col("notes_b64")).alias("notes_back"))


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Counts default to 0 and text to '' where NULL."""
    cols = ["row_id", "visits", "purchases", "refunds", "first_name", "email", "phone", "notes"]
    rows = table(spark, folder, "source_rows").select(*cols)
    return FN.fill_by_kind(rows, ["visits", "purchases", "refunds"], ["first_name", "email", "phone", "notes"])


def nan_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with NaN turned into NULL."""
    rows = table(spark, folder, "source_rows").select("row_id", "score")
    return S.nan_to_null(rows, ["score"])


def decrypt_tokens(tokens: DataFrame, key: bytes) -> DataFrame:
    """Plaintext of each row's signed token (NULL when its signature fails)."""
    return FN.decrypt_tokens(tokens, "token", FN.TokenKey(key)).select("row_id", "plaintext")


def lookup_chain_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Customers enriched with nation, then region names, through dependent lookups.

    Spark sees from their size that nation and region fit beside each task.
    """
    cust = table(spark, folder, "customer").select("c_custkey", "c_nationkey")
    nation = table(spark, folder, "nation").select("n_nationkey", "n_name", "n_regionkey")
    region = table(spark, folder, "region").select("r_regionkey", "r_name")
    j = cust.join(nation, cust["c_nationkey"] == nation["n_nationkey"], "left")
    j = j.join(region, j["n_regionkey"] == region["r_regionkey"], "left")
    return j.select("c_custkey", "n_name", "r_name")


def html_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text lines of each raw web page, numbered."""
    return D.html_lines(table(spark, folder, "pages"))


def catalog_schema_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Spark type and key position of every source catalog column."""
    return S.specs_from_catalog(table(spark, folder, "catalog_columns"))


def catalog_table_specs(spark: SparkSession, folder: str) -> DataFrame:
    """One spec per source table: ordered key and ordered typed columns."""
    return S.table_specs(catalog_schema_sync(spark, folder))


CATALOG_ACCOUNT_COLUMNS = {
    "row_id": "bigint", "tenant_id": "bigint", "first_name": "string", "last_name": "string", "email": "string",
    "balance": "decimal(12,2)", "score": "double", "is_active": "boolean", "created_at": "timestamp", "updated_at": "timestamp_ntz",
    "profile": "string", "avatar": "binary", "location": "string",
}


def catalog_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """The source accounts table, loaded by its entry in the source database's catalog."""
    entry = table(spark, folder, "catalog_columns").where(
        "source_system = 'postgres' AND table_schema = 'public' AND table_name = 'accounts'"
    )
    loaded = load_by_catalog(entry, table(spark, folder, "source_rows"), work_dir(spark, "catalog-load"), "created_at")
    missing = lambda c, kind: F.lit(None).cast(kind).alias(c)
    return loaded.select(*[F.col(c) if c in loaded.columns else missing(c, kind) for c, kind in CATALOG_ACCOUNT_COLUMNS.items()])


def load_by_catalog(entry: DataFrame, rows: DataFrame, root: str, cursor_column: str | None = None) -> DataFrame:
    """Upsert ``rows`` into the replica under ``root`` with the columns, types and key that ``entry`` declares.

    ``entry`` has the catalog rows of one table. Names on both sides are compared in snake case; two
    columns that get the same name stop the load with a ``ValueError``. Declared columns that ``rows`` lacks
    are NULL, others of ``rows`` are left out. The greatest ``cursor_column`` is saved after the write.
    """
    columns = S.specs_from_catalog(entry).withColumn("name", S.snake_case(F.col("column_name"))).orderBy("ordinal_position").collect()
    names = [column.name for column in columns]
    if len(set(names)) < len(names):
        raise ValueError(f"columns of the catalog entry collide in snake case: {names}")
    key = [column.name for column in sorted(columns, key=lambda c: (c.key_position is None, c.key_position)) if column.key_position is not None]
    found = S.normalize_names(rows)
    typed = found.select(*[S.as_declared(found, column.name, column.spark_type).alias(column.name) for column in columns])
    reached = typed.agg(F.max(cursor_column).alias("cursor")) if cursor_column in names else None
    return sync_step(root, typed, key, reached)


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Snake-case column names, with collisions within a table flagged."""
    cols = table(spark, folder, "catalog_columns").select(
        "column_id", "source_system", "table_schema", "table_name", "column_name"
    )
    named = cols.withColumn("normalized", S.snake_case(F.col("column_name")))
    clashes = named.groupBy("source_system", "table_schema", "table_name", "normalized").agg(
        (F.count(F.lit(1)) > 1).alias("collision")
    )
    return named.join(clashes, ["source_system", "table_schema", "table_name", "normalized"]).select(
        "column_id", "normalized", "collision"
    )


# Reference SQL (DuckDB, tables registered as views under their names).

CUSTOMER_REGION_SQL = """
SELECT c.c_custkey, n.n_name, r.r_name
FROM customer c LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
"""

SCORE_WITHOUT_NAN_SQL = """
SELECT row_id, CASE WHEN isnan(score) THEN NULL ELSE score END AS score FROM source_rows
"""

DEFAULTED_COLUMNS_SQL = """
SELECT row_id, coalesce(visits, 0) AS visits, coalesce(purchases, 0) AS purchases, coalesce(refunds, 0) AS refunds,
       coalesce(first_name, '') AS first_name, coalesce(email, '') AS email, coalesce(phone, '') AS phone,
       coalesce(notes, '') AS notes
FROM source_rows
"""

COUNT_TOTALS_SQL = """
SELECT row_id, CAST(coalesce(visits, 0) + coalesce(purchases, 0) + coalesce(refunds, 0) AS BIGINT) AS total_events,
       coalesce(visits, 0) > 0 AS has_visits, coalesce(purchases, 0) > 0 AS has_purchases,
       coalesce(refunds, 0) > 0 AS has_refunds
FROM source_rows
"""
