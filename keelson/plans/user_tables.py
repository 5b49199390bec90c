"""Running user table definitions: source, key, declared schema, transform, cursor.

A definition says how to read a table, which rows are new (a cursor column),
how to reshape them (a DataFrame -> DataFrame transform), which columns are
declared, and the key to upsert by. :func:`sync_tables` runs every definition
against saved cursors and returns the new replicas and the advanced cursors;
each step is an operator of this package, so a definition is ordinary Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.operators import changes as C
from keelson.operators import incremental as I
from keelson.operators import schema as S
from keelson.plans import landing
from keelson.sources.replica import saved_state, sync_step
from keelson.tables import table, work_dir


@dataclass(frozen=True)
class TableDefinition:
    """One user table: ``source(spark, folder)`` reads it; ``key`` upserts it."""

    name: str
    source: Callable[[SparkSession, str], DataFrame]
    key: tuple[str, ...]
    spec: S.TableSpec | None = None
    transform: Callable[[DataFrame], DataFrame] | None = None
    cursor_column: str | None = None
    order: tuple[str, ...] = field(default_factory=tuple)


def sync_table(spark: SparkSession, folder: str, d: TableDefinition, cursors: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Upsert a table's new rows into its stored replica under ``root``, then save its cursor; returns both.

    Without a stored replica every row is new, whatever the cursors say. Rows without a
    cursor value are read by every run; they replace a stored row only if they differ from it and do not
    come before it in the table's order.
    """
    stored = saved_state(spark, f"{root}/{d.name}")
    rows = d.source(spark, folder)
    if stored.cursors is not None:
        cursors = stored.cursors
        if d.cursor_column:
            c = cursors.select(F.max("cursor_ts")).scalar()
            rows = rows.filter(c.isNull() | (F.col(d.cursor_column) > c) | F.col(d.cursor_column).isNull())
    if d.transform is not None:
        rows = d.transform(rows)
    if d.spec is not None:
        rows = S.conform(rows, d.spec)
    order = list(d.order or ([d.cursor_column] if d.cursor_column else list(d.key)))
    others = [c for c in rows.columns if c not in d.key]
    new = (
        rows.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in d.key]))
        .groupBy(*d.key)
        .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
        .select(*d.key, "_r.*")
    )
    if stored.replica is not None:
        new = _not_outdated(new, stored.replica, d.key, order, d.cursor_column)
    if d.cursor_column:
        batch = rows.select(
            F.lit(d.name).alias("table_name"), F.lit("").alias("scope"),
            F.col(d.cursor_column).cast("timestamp").alias("cursor_ts"), F.lit(None).cast("bigint").alias("tie_id"),
        )
        saved = cursors.filter((F.col("table_name") == d.name) & (F.col("scope") == ""))
        new_cursor = I.advance_cursors(saved, batch)
    else:
        new_cursor = spark.createDataFrame([(d.name, "", None, None)], "table_name string, scope string, cursor_ts timestamp, tie_id bigint")
    replica = sync_step(f"{root}/{d.name}", new, d.key, new_cursor)
    return replica, saved_state(spark, f"{root}/{d.name}").cursors


def _not_outdated(new: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str], cursor_column: str | None) -> DataFrame:
    """``new`` without rows that equal the stored one of their key or come before it."""
    untimed = F.col(cursor_column).isNull() if cursor_column else F.lit(True)
    held = stored.select(*[F.col(c).alias(f"_held_{c}") for c in key], F.struct(*new.columns).alias("_held"))
    same_key = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"_held_{c}") for c in key])
    joined = new.where(untimed).join(held, same_key, "left")
    later = F.struct(*order) >= F.struct(*[F.col(f"_held.{c}") for c in order])
    differs = ~F.struct(*new.columns).eqNullSafe(F.col("_held"))
    kept = joined.where(F.col("_held").isNull() | (later & differs)).select(*new.columns)
    return kept.unionAll(new.where(~untimed)) if cursor_column else kept


def sync_tables(
    spark: SparkSession, folder: str, definitions: Sequence[TableDefinition], cursors: DataFrame, root: str | None = None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Run every definition; returns ``{name: replica}`` and the new cursors.

    ``root`` is the folder of the stored replicas (default: a new one).
    """
    root, replicas, new = root or work_dir(spark, "user-tables"), {}, None
    for d in definitions:
        replica, cur = sync_table(spark, folder, d, cursors, root)
        replicas[d.name] = replica
        new = cur if new is None else new.unionByName(cur)
    return replicas, new


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "source_rows")


def _clean_accounts(df: DataFrame) -> DataFrame:
    return df.select(
        "row_id", "tenant_id", "updated_at",
        F.trim("first_name").alias("first_name"), F.lower(F.trim("email")).alias("email"),
        F.lower(F.trim("status")).alias("status"), "balance",
    )


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    r = C.apply_changes(table(spark, folder, "change_log"))
    return C.active_rows(r.filter(F.col("source_table") == "contacts")).select("record_id", "name", "status", "updated_at")


def _shipments(spark: SparkSession, folder: str) -> DataFrame:
    recs = landing.table_records(spark, folder, "shipments")
    return landing.CSV.select_cells(recs, ["shipment_id", "store_code", "shipped_at", "weight_kg"], keep=["file_id", "modified_at", "line"])


DEFAULT_DEFINITIONS = (
    TableDefinition(
        "accounts", _accounts, ("row_id",),
        spec=S.TableSpec("accounts", ("row_id",), {"row_id": "LONG", "balance": "DECIMAL(12,2)", "updated_at": "UTC_DATETIME"}),
        transform=_clean_accounts, cursor_column="updated_at", order=("updated_at", "row_id"),
    ),
    TableDefinition("contacts", _contacts, ("record_id",), cursor_column="updated_at"),
    TableDefinition(
        "shipments", _shipments, ("shipment_id",),
        spec=landing.SHIPMENT_SPEC, cursor_column="modified_at", order=("modified_at", "file_id", "line"),
    ),
)


def user_defined_table_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the default definitions; one row per table with its rows and new cursor."""
    replicas, cursors = sync_tables(spark, folder, DEFAULT_DEFINITIONS, table(spark, folder, "cursors"))
    counts = None
    for name, r in replicas.items():
        c = r.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.join(cursors.select("table_name", "cursor_ts"), "table_name", "left")
