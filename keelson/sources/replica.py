"""A replica kept between runs, whose cost follows the changes and not the table.

A run adds one part: its own rows and, by their keys, which older rows they replace. Older
parts stay as they are. A reader takes all parts and leaves out replaced rows. When several
parts of similar size have gathered, they are folded into one, so a table has few parts
and each row is rewritten a few times at most.

``<root>/state`` has one row per commit, naming the parts and the cursors in force. A run
writes its rejects, its rows and its cursors to a folder of its own and adds the state row last;
folding does the same. A run that stops earlier leaves the old state in force, so the next one reads the
same batch again and gets the same replica.

Each part records its columns. A reader widens them: a column that held whole numbers, then fractions, then
text is read as text, each value as exact as it was stored, and a column added later is NULL in earlier rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass, field
from functools import reduce
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from keelson.operators.schema import common_type, plain_number

#: Parts of similar size that are folded into one.
FOLDED_PARTS = 6
PART = "struct<folder: string, columns: string, n_rows: bigint, replaces: boolean, keys: string>"

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Part:
    """Rows written by one run, or folded from several."""

    folder: str
    columns: str  # schema of the rows, as a DDL list
    n_rows: int
    replaces: bool  # whether older rows with the same keys are gone
    keys: str | None = None  # folder of the replaced keys, where they are not those of the rows

    def rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.columns).parquet(self.folder)

    def replaced_keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.keys) if self.keys else self.rows(spark)


@dataclass
class SavedState:
    """Number of finished runs, with the replica and cursors as of the last one (None before the first)."""

    run: int
    replica: DataFrame | None
    cursors: DataFrame | None
    parts: list[Part] = field(default_factory=list)
    commit: int = 0


def saved_state(spark: SparkSession, root: str, combine: Combine | None = None) -> SavedState:
    """What the last finished run under ``root`` has saved; ``combine`` as in :func:`sync_step`."""
    try:
        last = spark.read.parquet(f"{root}/state").orderBy("commit", ascending=False).first()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        last = None
    if last is None:
        return SavedState(0, None, None)
    parts = [Part(*part) for part in last["parts"]]
    cursors = spark.read.parquet(last["cursors"]) if last["cursors"] else None
    return SavedState(last["run"], read_parts(spark, parts, last["key"], combine), cursors, parts, last["commit"])


def widened(column: Column, held: str, wanted: str) -> Column:
    """A stored value under a wider type; fractions become text in plain digits."""
    if held == wanted:
        return column
    text = column.cast("string")
    return plain_number(text) if wanted == "string" and held in ("float", "double") else column.cast(wanted)


def read_parts(spark: SparkSession, parts: Sequence[Part], key: Sequence[str], combine: Combine | None = None) -> DataFrame:
    """The rows of all parts, oldest first in the list, without those that a later part replaces.

    NULLs in a key equal each other. Only keys of later parts are compared, so the bulk of a table, in
    its oldest part, is not shuffled where Spark finds those keys small enough to send along.
    """
    types: dict[str, str] = {}
    for part in parts:
        for name, kind in _types(part.columns).items():
            types[name] = common_type(types.get(name, kind), kind)

    def cast(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        held = dict(rows.dtypes)
        value = lambda c: widened(F.col(c), held[c], types[c]) if c in held else F.lit(None).cast(types[c])
        return rows.select(*[value(c).alias(c) for c in columns])

    numbered = list(enumerate(parts))
    frames = []
    for (columns, replaces), group in groupby(numbered, lambda p: (p[1].columns, p[1].replaces)):
        group = list(group)
        if replaces:
            frames += [cast(part.rows(spark), list(types)).withColumn("_part", F.lit(n)) for n, part in group]
        else:  # nothing tells these apart, so one scan reads them all
            rows = spark.read.schema(columns).parquet(*[part.folder for _, part in group])
            frames.append(cast(rows, list(types)).withColumn("_part", F.lit(group[-1][0])))
    later = [(n, part) for n, part in numbered[1:] if part.replaces]
    if later:
        newest = frames.pop() if later[-1][0] == len(parts) - 1 else None
        keys = [cast(part.replaced_keys(spark), key).withColumn("_by", F.lit(n)) for n, part in later]
        gone = reduce(DataFrame.unionAll, keys).groupBy(*[F.col(c).alias(f"_gone_{c}") for c in key]).agg(F.max("_by").alias("_by"))
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_gone_{c}")) for c in key])
        older = reduce(DataFrame.unionAll, frames).join(gone, same & (F.col("_part") < F.col("_by")), "left_anti")
        frames = [older, *([newest] if newest is not None else [])]
    rows = reduce(DataFrame.unionAll, frames).drop("_part")
    return combine(rows) if combine else rows


def _types(columns: str) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in StructType.fromDDL(columns)}


def _written(rows: DataFrame, folder: str, table_column: str | None, replaces: bool, keys: str | None = None) -> Part:
    rows.write.parquet(folder, partitionBy=table_column)
    columns = rows.schema.toDDL()
    return Part(folder, columns, rows.sparkSession.read.schema(columns).parquet(folder).count(), replaces, keys)


def _save(spark: SparkSession, root: str, state: SavedState, key: Sequence[str], cursors: str | None) -> None:
    row = (state.commit, state.run, list(key), [astuple(part) for part in state.parts], cursors)
    columns = f"commit long, run long, key array<string>, parts array<{PART}>, cursors string"
    spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(f"{root}/state")


def folded_from(parts: Sequence[Part]) -> int | None:
    """Where the newest parts of similar size begin, if there are enough to fold."""
    start, held = len(parts) - 1, parts[-1].n_rows
    while start and parts[start - 1].n_rows <= 2 * max(held, 1):
        start -= 1
        held += parts[start].n_rows
    return start if len(parts) - start >= FOLDED_PARTS else None


def fold(spark: SparkSession, parts: list[Part], start: int, folder: str, key: Sequence[str], combine: Combine | None, table_column: str | None) -> list[Part]:
    """``parts`` with those from ``start`` on written as one."""
    newest = parts[start:]
    replaces, keys = any(part.replaces for part in newest), None
    if start and replaces:  # older parts still hold the replaced rows
        keys = f"{folder}/keys"
        replaced = [part.replaced_keys(spark).select(*key) for part in newest if part.replaces]
        reduce(DataFrame.unionAll, replaced).distinct().write.parquet(keys)
    rows = read_parts(spark, newest, key, combine)
    return [*parts[:start], _written(rows, f"{folder}/rows", table_column, replaces, keys)]


def sync_step(
    root: str,
    batch: DataFrame,
    key: Sequence[str],
    cursors: DataFrame | None = None,
    rejects: DataFrame | None = None,
    replaced: DataFrame | None = None,
    table_column: str | None = None,
    combine: Combine | None = None,
    append: bool = False,
) -> DataFrame:
    """Upsert ``batch`` by ``key`` into the replica under ``root``, then save ``cursors``.

    The batch replaces the stored rows whose ``key`` it holds or, where given, those whose
    ``key`` the frame ``replaced`` holds. With ``combine``, rows replace nothing: the replica
    is ``combine`` of all rows ever written, which must not depend on their order or on how they
    are cut into batches. With ``append``, rows replace nothing and stay as they are for good.
    With ``table_column``, each part has one folder per value of that column. Returns the replica as saved.
    """
    spark = batch.sparkSession
    before = saved_state(spark, root)
    own = f"{root}/run-{before.run + 1}-{uuid.uuid4().hex[:8]}"
    if rejects is not None:
        rejects.write.parquet(f"{own}/rejects")
    keys = None
    if replaced is not None and before.parts:
        keys = f"{own}/replaced"
        replaced.select(*key).distinct().write.parquet(keys)
    part = _written(batch, f"{own}/replica", table_column, not (combine or append), keys)
    if cursors is not None:
        cursors.write.parquet(f"{own}/cursors")
    saved = f"{own}/cursors" if cursors is not None else None
    state = SavedState(before.run + 1, None, None, [*before.parts, part], before.commit + 1)
    _save(spark, root, state, key, saved)
    start = None if append else folded_from(state.parts)
    if start is not None:
        parts = fold(spark, state.parts, start, f"{own}/folded", key, combine, table_column)
        state = SavedState(state.run, None, None, parts, state.commit + 1)
        _save(spark, root, state, key, saved)
    return read_parts(spark, state.parts, key, combine)


def append_new(root: str, batch: DataFrame, key: Sequence[str], version: str, table_column: str | None = None) -> DataFrame:
    """Add the rows of ``batch`` whose ``key`` is not stored yet to a table that is never rewritten.

    ``version`` is a column of the key. Only stored files whose range of versions meets
    the batch's are read to find repeats, so a rerun adds nothing and a later batch costs its own size.
    """
    spark = batch.sparkSession
    stored = saved_state(spark, root).replica
    if stored is not None:
        low, high = batch.agg(F.min(version), F.max(version)).first()
        met = stored.where(F.col(version).between(low, high) | F.col(version).isNull()) if low is not None else stored
        met = met.select(*[F.col(c).alias(f"_met_{c}") for c in key])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_met_{c}")) for c in key])
        batch = batch.join(met, same, "left_anti")
    return sync_step(root, batch, key, table_column=table_column, append=True)


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """Folders of parts that were folded since: ``folder`` of each, which may be removed once no reader uses it."""
    states = spark.read.parquet(f"{root}/state").select("commit", F.explode("parts").alias("part"))
    last = states.agg(F.max("commit")).scalar()
    return states.groupBy(F.col("part.folder").alias("folder")).agg(F.max("commit").alias("used")).where(F.col("used") < last).select("folder")
