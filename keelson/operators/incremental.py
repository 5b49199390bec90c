"""Incremental extraction: cursor filters, keyset and offset pages, batches.

Filters are plain column predicates so Catalyst pushes them into the Parquet
or JDBC scan. Keyset comparisons are spelled as ``t > a OR (t = a AND id > b)``
rather than a struct comparison, because only the former is pushed down.
Per-table cursors are small (one row per table and scope); they are joined,
never collected, except where a single scalar is read by a scalar subquery.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from keelson.tables import checkpoint_root, stored

DAY_US = 86_400_000_000


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def current_cursors(cursors: DataFrame) -> DataFrame:
    """The latest save per ``(table_name, scope)``, by ``saved_at`` then ``cursor_id``.

    A pair whose latest save has a NULL ``cursor_ts`` has no cursor; the row is
    kept with NULLs so callers can tell "saved but empty" from "never saved".
    """
    latest = F.max_by(F.struct("cursor_ts", "tie_id"), F.struct("saved_at", "cursor_id"))
    return (
        cursors.groupBy("table_name", "scope")
        .agg(latest.alias("_c"))
        .select("table_name", "scope", F.col("_c.cursor_ts").alias("cursor_ts"), F.col("_c.tie_id").alias("tie_id"))
    )


def since_cursor(df: DataFrame, col: str, cursor, inclusive: bool = False) -> DataFrame:
    """Rows after the cursor; strict by default, ``>=`` when ``inclusive``."""
    c = _ts(cursor)
    return df.filter(F.col(col) >= c) if inclusive else df.filter(F.col(col) > c)


def after_keyset(df: DataFrame, time_col: str, id_col: str, boundary_time, boundary_id) -> Column:
    """Predicate for rows after a ``(time, id)`` boundary; a NULL id is lowest."""
    t, b = _ts(boundary_time), F.lit(boundary_id) if not isinstance(boundary_id, Column) else boundary_id
    return (F.col(time_col) > t) | ((F.col(time_col) == t) & (b.isNull() | (F.col(id_col) > b)))


def keyset_page(df: DataFrame, time_col: str, id_col: str, boundary_time, boundary_id, size: int) -> DataFrame:
    """The next ``size`` rows after the boundary in ``(time, id)`` order, with ``page_pos``.

    ``orderBy().limit()`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps only ``size`` rows, so no full sort or shuffle of the table.
    """
    page = df.filter(after_keyset(df, time_col, id_col, boundary_time, boundary_id)).orderBy(time_col, id_col).limit(size)
    return page.withColumn("page_pos", F.row_number().over(Window.orderBy(time_col, id_col)).cast("int"))


def offset_slice(
    df: DataFrame, order: Sequence[Column], offset: int, limit: int, pos: str = "pos", most_sorted: int = 100_000
) -> DataFrame:
    """Rows ``offset+1 .. offset+limit`` of an ordering, with their 1-based position.

    Up to ``most_sorted`` rows are picked as a top-k. For a deeper page the rows are dealt into
    ranges of the ordering and counted there, and only the ranges that hold the page are sorted. Prefer
    :func:`keyset_page` for deep pages, whose cost does not grow with the offset.
    """
    if offset + limit <= most_sorted:
        top = df.orderBy(*order).limit(offset + limit)
        ranked = top.withColumn(pos, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
        return ranked.filter(F.col(pos) > offset)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew whenever the frame is computed, so it is written once.
    dealt = stored(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    before = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_before"), "_n")
    holding = before.filter((F.col("_before") < offset + limit) & (F.col("_before") + F.col("_n") > offset))
    ranked = dealt.join(holding, "_range").withColumn(
        pos, (F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")).cast("bigint")
    )
    return ranked.filter((F.col(pos) > offset) & (F.col(pos) <= offset + limit)).drop("_range", "_before", "_n")


def replay_window(df: DataFrame, col: str, cursor, buffer_hours: float) -> DataFrame:
    """Re-read from cursor minus a buffer (inclusive) to catch late rows.

    With no cursor (first sync) every row with a time is read.
    """
    if cursor is None:
        return df.filter(F.col(col).isNotNull())
    lower = _ts(cursor) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(buffer_hours * 3600.0))
    return df.filter(F.col(col) >= lower)


def id_range_batches(df: DataFrame, col: str, step: int, start=None) -> DataFrame:
    """Inclusive id ranges of ``step`` ids from ``start`` (default: smallest id).

    Empty ranges simply get no rows; they never end the scan. The smallest id
    is a scalar subquery, evaluated once.
    """
    lo = F.lit(start) if start is not None else df.select(F.min(col)).scalar()
    distance = F.col(col).cast("bigint") - lo
    batch_no = F.call_function("div", distance - F.pmod(distance, F.lit(step)), F.lit(step))
    batch_lo = lo + F.lit(step) * batch_no
    return df.withColumn("batch_no", batch_no).withColumn("batch_lo", batch_lo.cast("bigint")).withColumn(
        "batch_hi", (F.col("batch_lo") + F.lit(step - 1)).cast("bigint")
    )


def time_window_batches(df: DataFrame, col: str, start, end, width_days: int) -> DataFrame:
    """Half-open windows of ``width_days`` from ``start``, the last clipped to ``end``."""
    s, e = _ts(start), _ts(end)
    width = F.lit(width_days * DAY_US)
    k = F.floor((F.unix_micros(F.col(col)) - F.unix_micros(s)) / width)
    w_start = F.timestamp_micros(F.unix_micros(s) + k * width)
    w_end = F.least(F.timestamp_micros(F.unix_micros(s) + (k + 1) * width), e)
    return (
        df.filter((F.col(col) >= s) & (F.col(col) < e))
        .withColumn("window_start", w_start)
        .withColumn("window_end", w_end)
    )


def since_table_cursors(rows: DataFrame, cursors: DataFrame, table_col: str, time_col: str) -> DataFrame:
    """Each table read from its own whole-table cursor; no cursor reads it all.

    Whole-table cursors are one row per table, so the broadcast side is
    bounded by the number of tables.
    """
    table_cursors = current_cursors(cursors).filter(F.col("scope") == "").select(
        F.col("table_name").alias(table_col), F.col("cursor_ts").alias("_cursor")
    )
    j = rows.join(table_cursors, [table_col], "left")
    return j.filter(F.col("_cursor").isNull() | (F.col(time_col) > F.col("_cursor"))).drop("_cursor")


def backfill_new_tables(rows: DataFrame, cursors: DataFrame, table_col: str, time_col: str, initial) -> DataFrame:
    """Synced tables resume after their cursor; new tables start at ``initial``.

    Adds ``mode`` (``resume`` or ``backfill``).
    """
    table_cursors = current_cursors(cursors).filter(
        (F.col("scope") == "") & F.col("cursor_ts").isNotNull()
    ).select(F.col("table_name").alias(table_col), F.col("cursor_ts").alias("_cursor"))
    j = rows.join(table_cursors, [table_col], "left")
    synced = F.col("_cursor").isNotNull()
    keep = F.when(synced, F.col(time_col) > F.col("_cursor")).otherwise(F.col(time_col) >= _ts(initial))
    return j.filter(keep).withColumn("mode", F.when(synced, "resume").otherwise("backfill")).drop("_cursor")


def since_parent_cursors(
    rows: DataFrame, cursors: DataFrame, table: str, parent_col: str, time_col: str
) -> DataFrame:
    """One cursor per parent (scope = parent id as text); unseen parents start from the beginning.

    The cursor side has one row per parent; Spark picks broadcast or a
    shuffle join from its measured size (AQE), so nothing is forced here.
    """
    parent_cursors = (
        current_cursors(cursors)
        .filter((F.col("table_name") == table) & F.col("scope").rlike("^-?[0-9]+$"))
        .select(F.col("scope").alias("_scope"), F.col("cursor_ts").alias("_cursor"))
    )
    keyed = rows.withColumn("_scope", F.col(parent_col).cast("string"))
    j = keyed.join(parent_cursors, ["_scope"], "left")
    return j.filter(F.col("_cursor").isNull() | (F.col(time_col) > F.col("_cursor"))).drop("_cursor", "_scope")


def priority_slices(df: DataFrame, col: str, now, pivot_days: int, floor_days: int, width_days: int) -> DataFrame:
    """Slice 0: after ``now - pivot``; slice k: k-th ``width`` step back; stop at the floor.

    Rows at or before the floor and rows without a time are dropped.
    """
    n = _ts(now)
    pivot_us = F.unix_micros(n) - F.lit(pivot_days * DAY_US)
    floor_us = F.unix_micros(n) - F.lit(floor_days * DAY_US)
    t = F.unix_micros(F.col(col))
    k = F.when(t > pivot_us, F.lit(0)).otherwise(F.ceil((pivot_us - t) / F.lit(width_days * DAY_US)))
    return df.filter(F.col(col) > F.timestamp_micros(floor_us)).withColumn("slice", k.cast("int"))


def trailing_range(df: DataFrame, col: str, as_of: str, days: int) -> DataFrame:
    """Rows whose calendar date is within the last ``days`` days up to ``as_of``, inclusive."""
    d = F.to_date(F.lit(as_of))
    return df.filter(F.to_date(F.col(col)).between(F.date_sub(d, days), d))


def advance_cursors(cursors: DataFrame, batch: DataFrame) -> DataFrame:
    """New high-water mark per ``(table_name, scope)``.

    ``batch`` has ``table_name, scope, cursor_ts, tie_id``. The new mark is
    the greatest ``(cursor_ts, tie_id)`` of the saved cursors and the batch;
    NULL times are ignored, a NULL tie id is lowest, a backward save never
    lowers it and an empty batch leaves it unchanged.
    """
    cand = cursors.select("table_name", "scope", "cursor_ts", "tie_id").unionByName(
        batch.select("table_name", "scope", "cursor_ts", "tie_id")
    )
    best = F.max(F.when(F.col("cursor_ts").isNotNull(), F.struct("cursor_ts", "tie_id")))
    return cand.groupBy("table_name", "scope").agg(best.alias("_c")).select(
        "table_name", "scope", F.col("_c.cursor_ts").alias("cursor_ts"), F.col("_c.tie_id").alias("tie_id")
    )


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """A 1-based rank over the whole frame without funnelling it into one task.

    Rows are range-partitioned and sorted on ``order``; each row's position in
    its partition comes from ``monotonically_increasing_id`` (assigned in sorted
    order), and the partition's offset from a per-partition count, which has
    one row per partition and is safe to broadcast. Order values should be
    unique (add a tie-breaker) for a deterministic rank.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * F.lit(1 << 33))
    )
    # Range bounds are sampled anew whenever the frame is computed, so it must be computed once.
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset")
    )
    return (
        tagged.join(offsets, ["_pid"])
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_pid", "_local", "_offset")
    )


def utc(year: int, month: int, day: int) -> dt.datetime:
    """A UTC instant, for cursor literals."""
    return dt.datetime(year, month, day, tzinfo=dt.timezone.utc)
