"""Every version of every replicated row, with the change that began it and the one that ended it.

A version begins where a change creates a row or alters one of its values or its delete
flag. The state of a row after each change is a running "last assigned value" over its
changes in ``seq`` order. To keep a much-changed row from filling one task, the order is
cut into spans of ``seq``: each span starts from the state that the spans before it
leave behind, which needs one summary row per row and span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from keelson.operators.changes import VALUE_COLUMNS, valid_changes

KEY = ("source_table", "record_id", "line_no")


def _next_truncates(changes: DataFrame) -> DataFrame:
    """For each upsert, the first truncate of its table after it, as a change of that key.

    Looks inside the upsert's own span first, then at the first truncate of later spans.
    """
    marks = changes.filter(F.col("op").isin("upsert", "truncate")).select(*KEY, "op", "seq", "committed_at", "_span")
    truncate = F.when(F.col("op") == "truncate", F.struct("seq", "committed_at"))
    later_spans = Window.partitionBy("source_table").orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = marks.groupBy("source_table", "_span").agg(F.min(truncate).alias("_first"))
    firsts = firsts.select("source_table", "_span", F.last("_first", ignorenulls=True).over(later_spans).alias("_later"))
    inside = Window.partitionBy("source_table", "_span").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, 0)
    found = marks.withColumn("_next", F.last(truncate, ignorenulls=True).over(inside)).filter(F.col("op") == "upsert")
    found = found.join(firsts, ["source_table", "_span"]).withColumn("_next", F.coalesce("_next", "_later"))
    return found.filter(F.col("_next").isNotNull()).select(*KEY, F.lit("truncate").alias("op"), "_next.*")


def _line_changes(changes: DataFrame, sub_key_tables: Sequence[str]) -> DataFrame:
    """Changes per full key: those without a line repeated for each line upserted before them."""
    partial = F.col("source_table").isin(list(sub_key_tables)) & F.col("line_no").isNull()
    lines = changes.filter((F.col("op") == "upsert") & F.col("source_table").isin(list(sub_key_tables)))
    lines = lines.groupBy(*KEY).agg(F.min("seq").alias("_born"))
    spread = changes.filter(partial & F.col("op").isin("update", "delete")).drop("line_no")
    spread = spread.join(lines, ["source_table", "record_id"]).filter(F.col("seq") > F.col("_born")).drop("_born")
    return changes.filter(~partial & (F.col("op") != "truncate")).unionByName(spread)


def row_versions(
    log: DataFrame,
    value_cols: Sequence[str] = VALUE_COLUMNS,
    sub_key_tables: Sequence[str] = ("inventory",),
    span: int = 100_000,
) -> DataFrame:
    """One row per version of each key, from all valid changes of ``log``.

    ``valid_from_seq`` and ``valid_from`` come from the change that began the version,
    ``valid_to_seq`` and ``valid_to`` from the one that began the next (NULL for the
    latest). Repeated deliveries and the order of ``log`` change nothing.
    """
    changes = valid_changes(log).select(*KEY, "op", "seq", "committed_at", "set_cols", *value_cols)
    changes = changes.withColumn("_span", F.floor(F.col("seq") / span))
    per_key = _line_changes(changes, sub_key_tables).unionByName(_next_truncates(changes), allowMissingColumns=True)
    is_upsert, named = F.col("op") == "upsert", F.coalesce("set_cols", F.array().cast("array<string>"))
    events = per_key.select(
        *KEY, "seq", "committed_at", F.floor(F.col("seq") / span).alias("_span"),
        F.when(is_upsert, F.lit(True)).alias("_exists"),
        F.when(is_upsert, F.lit(False)).when(F.col("op").isin("delete", "truncate"), F.lit(True)).alias("_deleted"),
        *[
            F.when(is_upsert | ((F.col("op") == "update") & F.array_contains(named, c)), F.struct(F.col(c).alias("v"))).alias(c)
            for c in value_cols
        ],
    )
    assigned = ["_exists", "_deleted", *value_cols]

    earlier = Window.partitionBy(*KEY).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = events.groupBy(*KEY, "_span").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in assigned]
    )
    carried = left_behind.select(*KEY, "_span", *[F.last(c, ignorenulls=True).over(earlier).alias(c) for c in assigned])
    events = events.unionByName(carried.filter("_exists"), allowMissingColumns=True)

    in_order = Window.partitionBy(*KEY, "_span").orderBy(F.asc_nulls_first("seq"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = events.select(*KEY, "_span", "seq", "committed_at", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in assigned])
    state = F.when(F.col("_exists"), F.struct(*[F.col(f"{c}.v").alias(c) for c in value_cols], "_deleted"))
    states = states.select(*KEY, "_span", "seq", "committed_at", state.alias("_state"))
    begun = states.withColumn("_before", F.lag("_state").over(in_order)).filter(
        F.col("seq").isNotNull() & F.col("_state").isNotNull() & ~F.col("_state").eqNullSafe(F.col("_before"))
    )
    begun = begun.select(*KEY, "_span", F.struct("seq", "committed_at").alias("_from"), "_state")

    # The first version of the next span ends the last one of this span.
    following = begun.groupBy(*KEY, "_span").agg(F.min("_from").alias("_from")).select(
        *KEY, "_span", F.lead("_from").over(Window.partitionBy(*KEY).orderBy("_span")).alias("_from")
    )
    ends = begun.unionByName(following.filter(F.col("_from").isNotNull()), allowMissingColumns=True)
    ends = ends.withColumn("_to", F.lead("_from").over(Window.partitionBy(*KEY, "_span").orderBy("_from")))
    return ends.filter(F.col("_state").isNotNull()).select(
        *KEY,
        F.col("_from.seq").alias("valid_from_seq"), F.col("_to.seq").alias("valid_to_seq"),
        F.col("_from.committed_at").alias("valid_from"), F.col("_to.committed_at").alias("valid_to"),
        "_state.*",
    )
