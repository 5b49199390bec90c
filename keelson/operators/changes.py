"""Applying ordered change feeds to keyed replicas.

A change log holds upserts (whole rows), updates (assigning the columns named
in a set-list), deletes and truncates, ordered by a unique ``seq``. The final
state of a key does not depend on the order rows arrive in, only on ``seq``:

* each value column comes from the latest upsert, or from a later update that
  names it (an assigned NULL included);
* the key is deleted when its latest delete (or its table's latest truncate)
  comes after its latest upsert;
* changes before the first upsert of a key do nothing.

All of this is one keyed aggregate of ``max`` over ``(seq, value)`` structs.
The aggregate is associative, commutative and idempotent, so Spark combines it
map-side before the shuffle (a hot key costs one row per task, not one task),
repeated deliveries need no de-duplication, and a running state can be merged
with a new batch by aggregating the union again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

VALID_OPS = ("upsert", "update", "delete", "truncate")
VALUE_COLUMNS = ("name", "status", "amount", "quantity", "updated_at", "attrs")

# Level of a summarized change: one key, every line of a product, or a table.
KEY, PARTIAL, TABLE = "key", "partial", "table"


def reject_reason(
    op: str = "op",
    record_id: str = "record_id",
    seq: str = "seq",
    table_col: str = "source_table",
    sub_key: str | None = "line_no",
    sub_key_tables: Sequence[str] = ("inventory",),
) -> Column:
    """The first rule a change row breaks, or NULL when it is valid.

    ``bad_op``: the operation is not exactly one of the four kinds;
    ``missing_key``: no key on a non-truncate, or no line on a line-keyed upsert;
    ``missing_seq``: no order value.
    """
    o = F.col(op)
    missing_line = F.lit(False)
    if sub_key is not None:
        missing_line = (
            F.col(table_col).isin(list(sub_key_tables)) & (o == "upsert") & F.col(sub_key).isNull()
        )
    return (
        F.when(~F.coalesce(o.isin(list(VALID_OPS)), F.lit(False)), F.lit("bad_op"))
        .when((F.col(record_id).isNull() & (o != "truncate")) | missing_line, F.lit("missing_key"))
        .when(F.col(seq).isNull(), F.lit("missing_seq"))
    )


def with_reject_reason(log: DataFrame, **kwargs) -> DataFrame:
    """Add ``_reason`` (NULL for valid rows)."""
    return log.withColumn("_reason", reject_reason(**kwargs))


def valid_changes(log: DataFrame, **kwargs) -> DataFrame:
    """Rows passing every rule of :func:`reject_reason`."""
    return log.filter(reject_reason(**kwargs).isNull())


def rejected_changes(log: DataFrame, **kwargs) -> DataFrame:
    """Rows failing a rule, with ``_reason``; repeated deliveries count once."""
    return (
        with_reject_reason(log, **kwargs)
        .filter(F.col("_reason").isNotNull())
        .dropDuplicates(["change_id"])
    )


def _struct_of(seq: Column, value: Column) -> Column:
    return F.struct(seq.alias("s"), value.alias("v"))


def summarize_changes(
    log: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    table_col: str = "source_table",
    record_id: str = "record_id",
    sub_key: str | None = "line_no",
    sub_key_tables: Sequence[str] = ("inventory",),
) -> DataFrame:
    """Fold valid changes into one summary row per key, product and table.

    ``_level`` tells what a row summarizes: a full key, a partial key (an
    update or delete naming a product but no line, acting on each of its
    lines), or a whole table (its truncates). The result is itself a valid
    input: ``summarize_changes(union(summary, more))`` equals summarizing all
    changes at once, which is how a stream merges batches.
    """
    op, seq = F.col("op"), F.col("seq")
    partial = F.lit(False)
    if sub_key is not None:
        partial = F.col(table_col).isin(list(sub_key_tables)) & F.col(sub_key).isNull()
    level = F.when(op == "truncate", F.lit(TABLE)).when(partial, F.lit(PARTIAL)).otherwise(F.lit(KEY))
    set_cols = F.coalesce(F.col("set_cols"), F.array().cast("array<string>"))
    is_upsert, is_update = op == "upsert", op == "update"

    keyed = log.select(
        F.col(table_col),
        F.when(op != "truncate", F.col(record_id)).alias(record_id),
        *([F.when(level == KEY, F.col(sub_key)).alias(sub_key)] if sub_key else []),
        level.alias("_level"),
        F.when(is_upsert, seq).alias("_u_max"),
        F.when(op.isin("delete", "truncate"), seq).alias("_d_max"),
        F.when(op.isin("update", "delete"), seq).alias("_ud_max"),
        *[
            F.when(is_upsert | (is_update & F.array_contains(set_cols, c)), _struct_of(seq, F.col(c))).alias(
                f"_b_{c}"
            )
            for c in value_cols
        ],
    )
    return merge_summaries(keyed, value_cols, table_col, record_id, sub_key)


def merge_summaries(
    summaries: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    table_col: str = "source_table",
    record_id: str = "record_id",
    sub_key: str | None = "line_no",
) -> DataFrame:
    """Combine summary rows of the same key (partial aggregation friendly)."""
    keys = [table_col, record_id, *([sub_key] if sub_key else []), "_level"]
    return summaries.groupBy(*keys).agg(
        F.max("_u_max").alias("_u_max"),
        F.max("_d_max").alias("_d_max"),
        F.max("_ud_max").alias("_ud_max"),
        *[F.max(f"_b_{c}").alias(f"_b_{c}") for c in value_cols],
    )


def replica_from_summary(
    summary: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    table_col: str = "source_table",
    record_id: str = "record_id",
    sub_key: str | None = "line_no",
) -> DataFrame:
    """Final rows: one per key with an upsert, ``_deleted`` and ``_seq``.

    A window over the parent key hands partial-key summaries to their lines, so
    the log is read in full only once. The truncate marks (one row per table)
    need a second, narrow scan of the truncates alone.
    """
    rows = summary.filter(F.col("_level") != TABLE)
    spread = {"_p_d_max": "_d_max", "_p_ud_max": "_ud_max", **{f"_p_{c}": f"_b_{c}" for c in value_cols}}
    if sub_key:
        lines = Window.partitionBy(table_col, record_id)
        of_parent = {p: F.max(F.when(F.col("_level") == PARTIAL, F.col(c))).over(lines) for p, c in spread.items()}
        rows = rows.select("*", *[value.alias(p) for p, value in of_parent.items()])
    keys = rows.filter((F.col("_level") == KEY) & F.col("_u_max").isNotNull())
    marks = summary.filter(F.col("_level") == TABLE).select(
        F.col(table_col), F.col("_d_max").alias("_t_max")
    )
    joined = keys.join(marks, [table_col], "left")
    values = [
        F.when(F.col(f"_p_{c}.s") > F.col(f"_b_{c}.s"), F.col(f"_p_{c}.v")).otherwise(F.col(f"_b_{c}.v")).alias(c)
        if sub_key
        else F.col(f"_b_{c}.v").alias(c)
        for c in value_cols
    ]
    removals = ["_d_max", "_t_max", *(["_p_d_max"] if sub_key else [])]
    latest_removal = F.greatest(*removals)
    return joined.select(
        F.col(table_col),
        F.col(record_id),
        *([F.col(sub_key)] if sub_key else []),
        *values,
        F.coalesce(latest_removal > F.col("_u_max"), F.lit(False)).alias("_deleted"),
        F.greatest("_u_max", "_ud_max", *(["_p_ud_max"] if sub_key else [])).alias("_seq"),
    )


def apply_changes(log: DataFrame, **kwargs) -> DataFrame:
    """Replica state after every valid change of ``log`` (soft deletes kept).

    Invalid rows (see :func:`reject_reason`) are ignored; route them to
    :func:`rejected_changes` first to keep them.
    """
    return replica_from_summary(summarize_changes(valid_changes(log)), **kwargs)


def active_rows(replica: DataFrame) -> DataFrame:
    """The replica without its tombstones."""
    return replica.filter(~F.col("_deleted")).drop("_deleted")


def altered_rows(before: DataFrame, after: DataFrame, key: Sequence[str] = ("source_table", "record_id", "line_no")) -> DataFrame:
    """Rows of the replica ``after`` that are new or differ from those in ``before``.

    ``effect`` says what happened: ``inserted``, ``deleted``, ``restored`` or ``updated``.
    """
    rest = [c for c in after.columns if c not in key]
    was = before.select(*[F.col(c).alias(f"_was_{c}") for c in key], F.struct(*rest).alias("_was"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_was_{c}")) for c in key])
    effect = (
        F.when(F.col("_was").isNull(), F.lit("inserted"))
        .when(F.col("_deleted") & ~F.col("_was._deleted"), F.lit("deleted"))
        .when(~F.col("_deleted") & F.col("_was._deleted"), F.lit("restored"))
        .otherwise(F.lit("updated"))
    )
    differs = ~F.struct(*rest).eqNullSafe(F.col("_was"))
    return after.join(was, same_key, "left").filter(differs).select(*key, effect.alias("effect"), *rest)


def _single_table(log: DataFrame, table: str, ops: Sequence[str]) -> DataFrame:
    return log.filter(
        (F.col("source_table") == table)
        & F.col("op").isin(list(ops))
        & F.col("seq").isNotNull()
        & (F.col("record_id").isNotNull() | (F.col("op") == "truncate"))
    )


def upsert(log: DataFrame, table: str, value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Last upsert by ``seq`` wins per key; omitted columns stay NULL."""
    rows = _single_table(log, table, ["upsert"])
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key=None), value_cols, sub_key=None)


def patch(log: DataFrame, table: str, value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Upserts plus updates assigning only their set-list columns."""
    rows = _single_table(log, table, ["upsert", "update"])
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key=None), value_cols, sub_key=None)


def soft_delete(log: DataFrame, table: str, value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Upserts plus deletes that flag a key and keep its values."""
    rows = _single_table(log, table, ["upsert", "delete"])
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key=None), value_cols, sub_key=None)


def soft_truncate(log: DataFrame, table: str, value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Upserts plus truncates that flag every key written before them."""
    rows = _single_table(log, table, ["upsert", "truncate"])
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key=None), value_cols, sub_key=None)


def update_where(log: DataFrame, table: str = "inventory", value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Updates naming only the parent key apply to each of its lines."""
    rows = _single_table(log, table, ["upsert", "update"]).filter(
        (F.col("op") != "upsert") | F.col("line_no").isNotNull()
    )
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key_tables=[table]), value_cols)


def delete_where(log: DataFrame, table: str = "inventory", value_cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Deletes naming only the parent key flag each of its lines."""
    rows = _single_table(log, table, ["upsert", "delete"]).filter(
        (F.col("op") != "upsert") | F.col("line_no").isNotNull()
    )
    return replica_from_summary(summarize_changes(rows, value_cols, sub_key_tables=[table]), value_cols)


def keep_history(log: DataFrame, table: str, version: str = "seq") -> DataFrame:
    """Every upserted state, keyed by record and version; nothing is overwritten.

    Repeated deliveries of one change collapse on ``(record_id, version)``.
    """
    rows = _single_table(log, table, ["upsert"])
    return rows.select("record_id", version, *VALUE_COLUMNS).dropDuplicates(["record_id", version])


def reload_snapshot(target: DataFrame, snapshot: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """Truncate then upsert a full snapshot: keys missing from it end up deleted.

    ``target`` and ``snapshot`` both carry ``key`` and the ``keep`` columns;
    a snapshot row wins where both have the key.
    """
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in keep])
    s = snapshot.select(key, *[F.col(c).alias(f"_s_{c}") for c in keep], F.lit(True).alias("in_snapshot"))
    j = t.join(s, [key], "full_outer")
    in_snap = F.coalesce(F.col("in_snapshot"), F.lit(False))
    return j.select(
        key,
        in_snap.alias("in_snapshot"),
        (~in_snap).alias("_deleted"),
        *[F.when(in_snap, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in keep],
    )


def route_changes(log: DataFrame, tables: Sequence[str]) -> dict[str, DataFrame]:
    """One replica per table of a shared feed; a truncate affects only its table."""
    replica = apply_changes(log)
    return {t: replica.filter(F.col("source_table") == t) for t in tables}


def committed_changes(log: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Changes at or before the last saved checkpoint, one per ``change_id``.

    The mark is a scalar subquery: Spark computes ``max(seq)`` once and
    filters the scan with it, with no join.
    """
    mark = checkpoints.select(F.max("seq")).scalar()
    return (
        log.filter(F.col("seq").isNotNull() & (F.col("seq") <= mark))
        .select("change_id", "source_table", "seq")
        .dropDuplicates(["change_id"])
    )


def resume_state(checkpoints: DataFrame) -> DataFrame:
    """The saved state text of the last checkpoint (ties: greatest id)."""
    return checkpoints.agg(
        F.max_by(F.col("state"), F.struct("seq", "checkpoint_id")).alias("state"),
        F.max("seq").alias("seq"),
    )


def first_seen(log: DataFrame, table: str, at: str = "received_at") -> DataFrame:
    """When each key was first and last observed by any key-level change."""
    rows = _single_table(log, table, ["upsert", "update", "delete"])
    return rows.groupBy("record_id").agg(
        F.min(at).alias("first_seen_at"), F.max(at).alias("last_seen_at")
    )
