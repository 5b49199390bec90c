"""Replication jobs over a change feed (``change_log``) and its checkpoints.

Each function takes ``(spark, folder)`` where ``folder`` holds the input
tables as Parquet, and returns the job's result as a DataFrame. The heavy
work is always one keyed aggregate over the feed (see
:mod:`keelson.operators.changes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from keelson.operators import changes as C
from keelson.operators import schema as S
from keelson.operators.nested import pack_json
from keelson.operators.versions import row_versions
from keelson.sources.replica import append_new, saved_state, sync_step, widened
from keelson.tables import stored, table, work_dir

REPLICA_COLUMNS = [
    "source_table", "record_id", "line_no", *C.VALUE_COLUMNS, "_deleted", "_seq",
]


def replicated(spark: SparkSession, folder: str) -> DataFrame:
    """Replica of every source table after the whole feed, computed but not stored."""
    return C.apply_changes(table(spark, folder, "change_log")).select(*REPLICA_COLUMNS)


def sync_feed(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Apply the whole feed to the replica stored under ``root``, one folder per source table.

    Rejected changes and the replica are written first; the resume positions, the
    greatest valid ``seq`` of each table, are saved last. A rerun gives the same replica.
    """
    log = table(spark, folder, "change_log")
    reached = C.valid_changes(log).groupBy("source_table").agg(F.max("seq").alias("applied_seq"))
    key = ["source_table", "record_id", "line_no"]
    return sync_step(root, replicated(spark, folder), key, reached, C.rejected_changes(log), table_column="source_table")


def change_feed_replication(spark: SparkSession, folder: str) -> DataFrame:
    """Replica of every source table after the whole feed, with soft-delete flags, as stored."""
    return sync_feed(spark, folder, work_dir(spark, "feed-sync"))


def sync_run_state(spark: SparkSession, folder: str) -> DataFrame:
    """Replicate the whole feed and return the resume position saved for each table."""
    root = work_dir(spark, "feed-sync")
    sync_feed(spark, folder, root)
    return saved_state(spark, root).cursors


def stored_replica_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that the changes since the last checkpoint alter in the stored replica, and how.

    The stored table holds summaries per key, from which the replica is read. A batch adds
    its own summaries and rewrites none. The batch's rejects are written first, the
    new resume position last.
    """
    log = table(spark, folder, "change_log")
    root, key = work_dir(spark, "stored-replica"), ["source_table", "record_id", "line_no", "_level"]
    mark = table(spark, folder, "checkpoints").agg(F.max("seq").alias("seq"))
    stored_part = F.coalesce(F.col("seq") <= F.lit(mark.first()["seq"]).cast("bigint"), F.lit(False))
    summaries = lambda changes: C.summarize_changes(C.valid_changes(changes))
    before = sync_step(root, summaries(log.filter(stored_part)), key, mark, combine=C.merge_summaries)
    batch = log.filter(~stored_part)
    reached = C.valid_changes(log).agg(F.max("seq").alias("seq"))
    after = sync_step(root, summaries(batch), key, reached, C.rejected_changes(batch), combine=C.merge_summaries)
    return C.altered_rows(C.replica_from_summary(before), C.replica_from_summary(after))


def replica_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every replicated row with the changes that began and ended it.

    Written as one history table per source table, after the changes set aside.
    """
    log = table(spark, folder, "change_log")
    key = ["source_table", "record_id", "line_no", "valid_from_seq"]
    versions = row_versions(log)
    history = sync_step(
        work_dir(spark, "version-history"), versions, key, rejects=C.rejected_changes(log), table_column="source_table"
    )
    return history.select(*versions.columns)


ATTRIBUTES = ("score", "tier", "tags", "geo")


def attribute_columns(rows: DataFrame, *keep: str) -> DataFrame:
    """The members of each row's JSON ``attrs`` as text columns after those to ``keep``.

    Each step is a column of its own, so that a text is parsed once for all members.
    """
    member = lambda name, kind: F.try_variant_get("_json", f"$.{name}", kind)
    written = F.from_json("attrs", "map<string,string>")["score"]
    parsed = rows.select(*keep, F.try_parse_json("attrs").alias("_json"), written.alias("_written"))
    scores = parsed.withColumn("_score", member("score", "variant"))
    kinds = scores.withColumn("_kind", S.json_value_kind(F.col("_score"), F.col("_written")))
    return kinds.select(
        *keep,
        S.member_text(F.col("_score"), F.col("_kind"), F.col("_written")).alias("score"),
        member("tier", "string").alias("tier"),
        pack_json(member("tags", "variant")).alias("tags"),
        pack_json(member("geo", "variant")).alias("geo"),
    )


def evolving_attributes_sync(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Each account's JSON attributes as columns of a stored table, synced in batches of the feed."""
    log = table(spark, folder, "change_log").where("source_table = 'accounts'")
    root = work_dir(spark, "account-attributes")
    bounds = log.agg(F.percentile_approx("seq", [k / batches for k in range(1, batches)], 10_000)).first()[0] or []
    batch = F.lit(0)
    for bound in sorted(set(bounds)):
        batch = batch + F.coalesce(F.col("seq") > bound, F.lit(False)).cast("int")
    for number in range(len(set(bounds)) + 1):
        stored_attributes = sync_attributes(log.where(batch == number), root)
    held = dict(stored_attributes.dtypes)
    text = lambda c: widened(F.col(c), held[c], "string") if c in held else F.lit(None).cast("string")
    return stored_attributes.select("record_id", *[text(c).alias(c) for c in ATTRIBUTES], "_deleted")


def sync_attributes(changes: DataFrame, root: str) -> DataFrame:
    """Apply a batch of account changes and upsert the attributes of the accounts that it alters.

    A column has the narrowest type that holds the batch's values: whole numbers, fractions or
    text. Where batches differ, the table is read with the widest of their types. An attribute that no
    account had before becomes a new column.
    """
    spark = changes.sparkSession
    key = ["source_table", "record_id", "line_no", "_level"]
    summary = saved_state(spark, f"{root}/summaries", C.merge_summaries).replica
    merged = sync_step(f"{root}/summaries", C.summarize_changes(C.valid_changes(changes)), key, combine=C.merge_summaries)
    after = C.replica_from_summary(merged)
    altered = after if summary is None else C.altered_rows(C.replica_from_summary(summary), after)
    rows = stored(attribute_columns(altered, "record_id", "_deleted"), "altered-attributes")
    return sync_step(f"{root}/attributes", S.narrowed(rows, ATTRIBUTES), ["record_id"])


def active_rows_view(spark: SparkSession, folder: str) -> DataFrame:
    """Live keys of the replicas: tombstones removed."""
    return C.active_rows(replicated(spark, folder))


def committed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Changes at or before the last saved checkpoint, one per delivery id."""
    return C.committed_changes(table(spark, folder, "change_log"), table(spark, folder, "checkpoints"))


def resume_state(spark: SparkSession, folder: str) -> DataFrame:
    """The state text to resume from: that of the last checkpoint."""
    return C.resume_state(table(spark, folder, "checkpoints"))


def history_mode_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Every upserted state of each account, added to a history table by record and version (seq)."""
    return keep_account_history(table(spark, folder, "change_log"), work_dir(spark, "account-history"))


def keep_account_history(log: DataFrame, root: str) -> DataFrame:
    """Add the account states of ``log`` that the history under ``root`` lacks; stored ones are never rewritten."""
    return append_new(root, C.keep_history(log, "accounts"), ["record_id", "seq"], "seq")


def upsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows after upserts alone: the last write by seq wins."""
    r = C.upsert(table(spark, folder, "change_log"), "accounts")
    return r.select("record_id", *C.VALUE_COLUMNS, "_seq")


def patch_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows after upserts and column patches (updates)."""
    r = C.patch(table(spark, folder, "change_log"), "accounts")
    return r.select("record_id", *C.VALUE_COLUMNS, "_seq")


def soft_delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Account rows after upserts and deletes: deleted keys flagged, values kept."""
    r = C.soft_delete(table(spark, folder, "change_log"), "accounts")
    return r.select("record_id", "name", "status", "amount", "_deleted")


def soft_truncate(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows after upserts and truncates: rows written before a truncate flagged."""
    r = C.soft_truncate(table(spark, folder, "change_log"), "contacts")
    return r.select("record_id", "_seq", "_deleted")


def update_where_partial_key(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory lines after updates, product-level updates applied to each line."""
    r = C.update_where(table(spark, folder, "change_log"), "inventory")
    return r.select("record_id", "line_no", "quantity", "status", "updated_at")


def delete_where_partial_key(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory lines after deletes, product-level deletes flagging each line."""
    r = C.delete_where(table(spark, folder, "change_log"), "inventory")
    return r.select("record_id", "line_no", "quantity", "_deleted")


def first_seen_tracking(spark: SparkSession, folder: str) -> DataFrame:
    """First and last time each account key was observed in the feed."""
    return C.first_seen(table(spark, folder, "change_log"), "accounts")


def snapshot_reload_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts replica reloaded from a full snapshot of the source table.

    The stored replica is first marked as truncated, so a run that stops before the
    snapshot is written leaves no row that looks live but may be gone.
    """
    target = replicated(spark, folder).filter(F.col("source_table") == "accounts")
    snapshot = table(spark, folder, "source_rows").select(F.col("row_id").alias("record_id"), "status")
    out = C.reload_snapshot(target.select("record_id", "status"), snapshot, "record_id", ["status"])
    root, columns = work_dir(spark, "snapshot-reload"), ["record_id", "in_snapshot", "_deleted", "status"]
    truncated = target.withColumns({"in_snapshot": F.lit(False), "_deleted": F.lit(True)}).select(*columns)
    sync_step(root, truncated, ["record_id"])
    return sync_step(root, out.select(*columns), ["record_id"])


def replica_source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts on which the replica and the current source table disagree, and how."""
    replica = replicated(spark, folder).where("source_table = 'accounts'").select("record_id", "_deleted", F.col("updated_at").alias("replica_updated_at"))
    source = table(spark, folder, "source_rows").select(F.col("row_id").alias("record_id"), F.col("updated_at").alias("source_updated_at"), F.lit(True).alias("_held"))
    deleted, held = F.col("_deleted"), F.col("_held").isNotNull()
    newer = F.col("source_updated_at").isNotNull() & (F.col("replica_updated_at").isNull() | (F.col("source_updated_at") > F.col("replica_updated_at")))
    finding = (
        F.when(held & deleted.isNull(), "missing").when(held & deleted, "deleted").when(~held & ~deleted, "extra").when(held & newer, "stale")
    )
    both = source.join(replica, "record_id", "full").withColumn("finding", finding).where(F.col("finding").isNotNull())
    return both.select("record_id", "finding", "source_updated_at", "replica_updated_at")


def missed_late_changes(spark: SparkSession, folder: str, buffer_hours: int = 2) -> DataFrame:
    """Changes that arrive too late for daily cursor syncs, and the replay buffer that would have caught them.

    A sync reads everything newer than its cursor, so the cursor after a day is the greatest ``committed_at``
    received by its end. It comes from one row per table and day.
    """
    log = table(spark, folder, "change_log").select("change_id", "source_table", "committed_at", "received_at")
    day = F.floor(F.unix_micros("received_at") / 86_400_000_000)
    log = log.withColumn("day", day)
    earlier = Window.partitionBy("source_table").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cursors = log.groupBy("source_table", "day").agg(F.max("committed_at").alias("newest"))
    cursors = cursors.select("source_table", "day", F.max("newest").over(earlier).alias("cursor_ts"))
    behind = F.unix_micros("cursor_ts") - F.unix_micros("committed_at")
    missed = log.join(cursors, ["source_table", "day"]).where(behind > buffer_hours * 3_600_000_000).dropDuplicates(["change_id"])
    hours = F.call_function("div", behind + F.lit(3_600_000_000 - 1), F.lit(3_600_000_000))
    return missed.select("change_id", "source_table", "committed_at", "received_at", "cursor_ts", hours.alias("buffer_hours"))


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows set aside with the first rule they break."""
    rej = C.rejected_changes(table(spark, folder, "change_log"))
    return rej.select("change_id", "source_table", "op", "_reason")


def error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected changes counted per reason."""
    return quarantine_rows(spark, folder).groupBy("_reason").agg(F.count(F.lit(1)).alias("n"))


def _distinct_valid(log: DataFrame) -> DataFrame:
    return C.valid_changes(log).dropDuplicates(["change_id"])


def operation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid changes per table and kind."""
    log = table(spark, folder, "change_log")
    return _distinct_valid(log).groupBy("source_table", "op").agg(F.count(F.lit(1)).alias("n"))


def sync_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per table: changes by kind, rejects and the cursor the run saves."""
    log = table(spark, folder, "change_log").select(
        "change_id", "source_table", "record_id", "line_no", "op", "seq", "committed_at"
    )
    tagged = C.with_reject_reason(log).dropDuplicates(["change_id"])
    ok = F.col("_reason").isNull()

    def n_op(op: str):
        return F.count(F.when(ok & (F.col("op") == op), F.lit(1))).cast("bigint").alias(f"n_{op}")

    return tagged.groupBy("source_table").agg(
        *[n_op(o) for o in C.VALID_OPS],
        F.count(F.when(~ok, F.lit(1))).cast("bigint").alias("n_rejected"),
        F.max(F.when(ok, F.col("committed_at"))).alias("cursor_ts"),
    )


def drop_all_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and value column, whether any row holds a value (columns to keep)."""
    log = table(spark, folder, "change_log")
    return S.null_column_report(log, "source_table", list(C.VALUE_COLUMNS))


def infer_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of each member of the ``attrs`` JSON across the feed."""
    log = table(spark, folder, "change_log").select("change_id", "attrs").dropDuplicates(["change_id"])
    return S.infer_columns(log, "attrs")


def schema_drift_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Type of ``attrs.score`` after each monthly batch, widening only.

    Each batch's attributes are added to a stored table, which is read with the widest
    types so far and with NULL for attributes that came later.
    """
    month = F.trunc(F.to_date("committed_at"), "month")
    log = table(spark, folder, "change_log").select("change_id", "attrs", month.alias("batch_month"))
    root = work_dir(spark, "drifting-attributes")
    members = stored(attribute_columns(log.where("attrs IS NOT NULL").dropDuplicates(["change_id"]), "change_id", "batch_month"), "attributes", "batch_month")
    for batch in members.select("batch_month").distinct().orderBy("batch_month").collect():
        own = members.where(F.col("batch_month").eqNullSafe(F.lit(batch[0])))
        sync_step(root, S.narrowed(own, ATTRIBUTES), ["change_id"], append=True)
    score = S.json_members(log, "attrs", keep=["batch_month"]).filter(F.col("field") == "score").select(
        "batch_month",
        F.when(F.col("kind").isin("long", "double"), F.col("kind"))
        .when(F.col("kind").isNotNull(), F.lit("string"))
        .alias("kind"),
    )
    months = log.select("batch_month").distinct()
    per_month = months.join(
        score.groupBy("batch_month").agg(F.max(S.kind_rank(F.col("kind"))).alias("_r")), "batch_month", "left"
    ).select("batch_month", S.rank_kind(F.col("_r")).alias("score_type"))
    return S.evolve_kinds(per_month, "batch_month", "score_type")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# jobs above whose result plain SQL can state; used as independent checks.

_VALID = """op IN ('upsert', 'update', 'delete', 'truncate') AND seq IS NOT NULL
  AND (record_id IS NOT NULL OR op = 'truncate')
  AND NOT (source_table = 'inventory' AND op = 'upsert' AND line_no IS NULL)"""

_REASON = """CASE WHEN op IS NULL OR op NOT IN ('upsert', 'update', 'delete', 'truncate') THEN 'bad_op'
       WHEN (record_id IS NULL AND op <> 'truncate') OR (source_table = 'inventory' AND op = 'upsert' AND line_no IS NULL) THEN 'missing_key'
       WHEN seq IS NULL THEN 'missing_seq' END"""

COMMITTED_CHANGES_SQL = """
SELECT DISTINCT change_id, source_table, seq FROM change_log
WHERE seq IS NOT NULL AND seq <= (SELECT max(seq) FROM checkpoints)
"""

ACCOUNT_HISTORY_SQL = """
SELECT DISTINCT record_id, seq, name, status, amount, quantity, updated_at, attrs FROM change_log
WHERE source_table = 'accounts' AND op = 'upsert' AND record_id IS NOT NULL AND seq IS NOT NULL
"""

LAST_ACCOUNT_UPSERT_SQL = """
SELECT record_id, name, status, amount, quantity, updated_at, attrs, seq AS _seq
FROM change_log
WHERE source_table = 'accounts' AND op = 'upsert' AND record_id IS NOT NULL AND seq IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY seq DESC) = 1
"""

ACCOUNT_SOFT_DELETES_SQL = f"""
WITH u AS ({LAST_ACCOUNT_UPSERT_SQL}),
d AS (SELECT record_id, max(seq) AS d FROM change_log
      WHERE source_table = 'accounts' AND op = 'delete' AND record_id IS NOT NULL AND seq IS NOT NULL GROUP BY record_id)
SELECT u.record_id, u.name, u.status, u.amount, coalesce(d.d > u._seq, false) AS _deleted
FROM u LEFT JOIN d USING (record_id)
"""

CONTACT_TRUNCATES_SQL = """
WITH u AS (SELECT record_id, max(seq) AS u FROM change_log
           WHERE source_table = 'contacts' AND op = 'upsert' AND record_id IS NOT NULL AND seq IS NOT NULL
           GROUP BY record_id),
t AS (SELECT max(seq) AS t FROM change_log WHERE source_table = 'contacts' AND op = 'truncate')
SELECT record_id, u AS _seq, coalesce((SELECT t FROM t) > u, false) AS _deleted FROM u
"""

ACCOUNT_FIRST_SEEN_SQL = """
SELECT record_id, min(received_at) AS first_seen_at, max(received_at) AS last_seen_at FROM change_log
WHERE source_table = 'accounts' AND op IN ('upsert', 'update', 'delete') AND record_id IS NOT NULL AND seq IS NOT NULL
GROUP BY record_id
"""

QUARANTINED_CHANGES_SQL = f"""
SELECT DISTINCT change_id, source_table, op, {_REASON} AS _reason FROM change_log
WHERE {_REASON} IS NOT NULL
"""

REJECTS_PER_REASON_SQL = f"""
SELECT _reason, count(DISTINCT change_id) AS n FROM ({QUARANTINED_CHANGES_SQL}) GROUP BY _reason
"""

VALID_CHANGES_PER_KIND_SQL = f"""
SELECT source_table, op, count(DISTINCT change_id) AS n FROM change_log WHERE {_VALID} GROUP BY source_table, op
"""

RUN_REPORT_SQL = f"""
WITH t AS (SELECT DISTINCT change_id, source_table, op, committed_at, {_REASON} AS r FROM change_log)
SELECT source_table,
       count(*) FILTER (WHERE r IS NULL AND op = 'upsert') AS n_upsert,
       count(*) FILTER (WHERE r IS NULL AND op = 'update') AS n_update,
       count(*) FILTER (WHERE r IS NULL AND op = 'delete') AS n_delete,
       count(*) FILTER (WHERE r IS NULL AND op = 'truncate') AS n_truncate,
       count(*) FILTER (WHERE r IS NOT NULL) AS n_rejected,
       max(committed_at) FILTER (WHERE r IS NULL) AS cursor_ts
FROM t GROUP BY source_table
"""

NON_NULL_COLUMNS_SQL = """
SELECT source_table, column_name, kept FROM (
  SELECT source_table, count(name) > 0 AS name, count(status) > 0 AS status, count(amount) > 0 AS amount,
         count(quantity) > 0 AS quantity, count(updated_at) > 0 AS updated_at, count(attrs) > 0 AS attrs
  FROM change_log GROUP BY source_table)
UNPIVOT (kept FOR column_name IN (name, status, amount, quantity, updated_at, attrs))
"""

INVENTORY_LINE_DELETES_SQL = """
WITH inv AS (SELECT * FROM change_log WHERE source_table = 'inventory' AND record_id IS NOT NULL AND seq IS NOT NULL),
u AS (SELECT record_id, line_no, seq AS u, quantity FROM inv
      WHERE op = 'upsert' AND line_no IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY record_id, line_no ORDER BY seq DESC) = 1)
SELECT u.record_id, u.line_no, u.quantity,
       EXISTS (SELECT 1 FROM inv d WHERE d.op = 'delete' AND d.record_id = u.record_id
               AND (d.line_no = u.line_no OR d.line_no IS NULL) AND d.seq > u.u) AS _deleted
FROM u
"""
