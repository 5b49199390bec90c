"""Schema and type projections: declared specs, inference, drift and names.

Declared column types follow the replication type names (BOOLEAN, SHORT, INT,
LONG, DECIMAL, FLOAT, DOUBLE, NAIVE_DATE, NAIVE_DATETIME, UTC_DATETIME, BINARY,
STRING, XML, JSON). Conforming a frame is one ``select`` of casts, so it fuses
into the scan's generated code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

# Declared type names and the Spark type each one is stored as.
DECLARED_TYPES = {
    "BOOLEAN": "boolean",
    "SHORT": "smallint",
    "INT": "int",
    "LONG": "bigint",
    "FLOAT": "float",
    "DOUBLE": "double",
    "NAIVE_DATE": "date",
    "NAIVE_DATETIME": "timestamp_ntz",
    "UTC_DATETIME": "timestamp",
    "BINARY": "binary",
    "STRING": "string",
    "XML": "string",
    "JSON": "string",
}

# Time formats tried in order when a declared time column arrives as text.
DEFAULT_TIME_FORMATS = ("yyyy/MM/dd HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


@dataclass(frozen=True)
class TableSpec:
    """A replicated table: name, primary key and declared column types."""

    name: str
    key: tuple[str, ...] = ()
    columns: Mapping[str, str] = field(default_factory=dict)

    def spark_type(self, column: str) -> str:
        return spark_type_of(self.columns[column])


def spark_type_of(declared: str) -> str:
    d = declared.strip().upper()
    m = re.fullmatch(r"DECIMAL\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", d)
    if m:
        return f"decimal({m.group(1)},{m.group(2)})"
    return DECLARED_TYPES[d]


def parse_time_text(c: Column, formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """First matching format wins; no match gives NULL. Text is read as UTC."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def conform(df: DataFrame, spec: TableSpec, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS) -> DataFrame:
    """Cast declared columns, add missing declared ones as NULL, pass the rest through.

    Values that do not cast become NULL (``try_cast``). Text times are parsed
    with ``time_formats`` in order.
    """
    present = set(df.columns)
    declared = []
    for name, decl in spec.columns.items():
        target = spec_type = spark_type_of(decl)
        if name not in present:
            declared.append(F.lit(None).cast(target).alias(name))
            continue
        src = df.schema[name].dataType
        c = F.col(name)
        if isinstance(src, T.StringType) and spec_type in ("timestamp", "timestamp_ntz"):
            expr = parse_time_text(c, time_formats).cast(spec_type)
        elif isinstance(src, T.StringType) and spec_type == "binary":
            expr = F.to_binary(c, F.lit("utf-8"))
        else:
            expr = c.try_cast(target)
        declared.append(expr.alias(name))
    rest = [F.col(c) for c in df.columns if c not in spec.columns]
    return df.select(*declared, *rest)


def null_column_report(df: DataFrame, group: str | None, columns: Sequence[str]) -> DataFrame:
    """Per group and column, ``kept`` = some row holds a non-NULL value.

    One aggregate of ``count(c)`` per column, unpivoted into rows.
    """
    keys = [group] if group else []
    agg = df.groupBy(*keys).agg(*[(F.count(c) > 0).alias(c) for c in columns])
    stacked = agg.unpivot(keys or None, list(columns), "column_name", "kept") if keys else agg.unpivot(
        [], list(columns), "column_name", "kept"
    )
    return stacked


def drop_null_columns(df: DataFrame, declared: Sequence[str] = ()) -> DataFrame:
    """Omit undeclared columns that are NULL in every row.

    The decision needs one aggregate (a single row of Booleans, read on the
    driver: its size is the column count, not the data).
    """
    candidates = [c for c in df.columns if c not in declared]
    if not candidates:
        return df
    row = df.agg(*[(F.count(c) > 0).alias(c) for c in candidates]).first()
    return df.select(*[c for c in df.columns if c in declared or row[c]])


# Kind order for widening: a column only ever moves right.
KIND_ORDER = ("long", "double", "string")


def json_value_kind(variant_value: Column, raw_text: Column) -> Column:
    """Kind of one JSON value: boolean, long, double, string or json.

    ``variant_value`` is the parsed value and ``raw_text`` its text as written;
    a number is ``long`` when written without fraction or exponent.
    """
    t = F.schema_of_variant(variant_value)
    is_number = t.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    integral = raw_text.rlike("^-?[0-9]+$")
    return (
        F.when(t == "VOID", F.lit(None))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(is_number & integral, F.lit("long"))
        .when(is_number, F.lit("double"))
        .when(t == "STRING", F.lit("string"))
        .otherwise(F.lit("json"))
    )


# A number in plain digits without needless zeros.
PLAIN_NUMBER = r"^(0|-?[1-9][0-9]*|-?(0|[1-9][0-9]*)\.[0-9]*[1-9])\z"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def plain_number(text: Column) -> Column:
    """The exact value of a JSON number in plain digits, without exponent or needless zeros.

    ``1.50e1`` gives ``15``. Numbers with an exponent beyond a million stay as written.
    """
    none = F.lit(0)

    def padded(n: Column) -> Column:
        digits, point = F.concat(n["whole"], n["fraction"]), F.length(n["whole"]) + n["shift"]
        zeros = lambda count: F.repeat(F.lit("0"), F.greatest(count, none))
        return F.struct(
            F.concat(zeros(-point), digits, zeros(point - F.length(digits))).alias("digits"), F.greatest(point, none).alias("cut")
        )

    def trimmed(n: Column) -> Column:
        left = F.regexp_replace(F.substring(n["digits"], F.lit(1), n["cut"]), "^0+", "")
        right = F.regexp_replace(F.substring(n["digits"], n["cut"] + 1, F.length(n["digits"])), "0+$", "")
        return F.struct(left.alias("left"), right.alias("right"))

    def signed(n: Column) -> Column:
        whole = F.when(n["left"] == "", F.lit("0")).otherwise(n["left"])
        value = F.when(n["right"] == "", whole).otherwise(F.concat(whole, F.lit("."), n["right"]))
        nonzero = (n["left"] != "") | (n["right"] != "")
        return F.when(text.startswith("-") & nonzero, F.concat(F.lit("-"), value)).otherwise(value)

    parts = F.struct(
        F.regexp_extract(text, "^-?([0-9]+)", 1).alias("whole"),
        F.regexp_extract(text, "\\.([0-9]+)", 1).alias("fraction"),
        F.coalesce(F.regexp_extract(text, "[eE]([+-]?[0-9]+)$", 1).try_cast("int"), none).alias("shift"),
    )
    exact = lambda n: _once(_once(padded(n), trimmed), signed)
    moved = _once(parts, lambda n: F.when(F.abs(n["shift"]) > 1_000_000, text).otherwise(exact(n)))
    # Most numbers are in plain digits already.
    return F.when(text.rlike(PLAIN_NUMBER), text).otherwise(moved)


def member_text(value: Column, kind: Column, written: Column) -> Column:
    """A JSON value of a :func:`json_value_kind` as text that holds any kind of value.

    Strings stay unchanged, numbers, given as they are ``written``, are in plain digits and
    other values in JSON; NULL when the value is missing or null.
    """
    return (
        F.when(kind.isin("long", "double"), plain_number(written))
        .when(kind == "string", F.try_variant_get(value, "$", "string"))
        .when(kind.isNotNull(), F.to_json(value))
    )


def json_members(df: DataFrame, json_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per top-level member of each JSON object text: ``field, kind``.

    Text that is not a JSON object gives no rows. The value's type comes from
    the variant parse; its written form (to tell ``1`` from ``1.0``) from a
    string-valued map parse of the same text.
    """
    parsed = df.select(
        *keep,
        F.try_parse_json(F.col(json_col)).alias("_v"),
        F.from_json(F.col(json_col), "map<string,string>").alias("_raw"),
    )
    members = parsed.select(
        *keep,
        F.col("_raw"),
        F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("field", "_val"),
    )
    return members.select(
        *keep, "field", json_value_kind(F.col("_val"), F.col("_raw")[F.col("field")]).alias("kind")
    )


def infer_columns(df: DataFrame, json_col: str) -> DataFrame:
    """Type of each undeclared JSON member judged from its non-null values.

    One kind stays; ``long`` mixed with ``double`` is ``double``; any other
    mix is ``string``. ``n`` counts non-null occurrences.
    """
    m = json_members(df, json_col).filter(F.col("kind").isNotNull())
    g = m.groupBy("field").agg(F.collect_set("kind").alias("_kinds"), F.count(F.lit(1)).alias("n"))
    kinds = F.array_sort(F.col("_kinds"))
    inferred = (
        F.when(F.size(kinds) == 1, kinds[0])
        .when(F.array_join(kinds, ",") == "double,long", F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return g.select("field", inferred.alias("inferred_type"), "n")


def kind_rank(kind: Column) -> Column:
    return F.when(kind == "long", 1).when(kind == "double", 2).when(kind.isNotNull(), 3)


def rank_kind(rank: Column) -> Column:
    return F.when(rank == 1, "long").when(rank == 2, "double").when(rank == 3, "string")


def evolve_kinds(batch_kinds: DataFrame, batch_col: str, kind_col: str) -> DataFrame:
    """Column type after each batch: the widest kind so far, never narrowing.

    ``batch_kinds`` has one row per batch (already aggregated), so the running
    maximum over batches is a window over a handful of rows.
    """
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, 0)
    return batch_kinds.withColumn(kind_col, rank_kind(F.max(kind_rank(F.col(kind_col))).over(w)))


def narrowed(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Text columns as whole numbers or fractions where every value survives that exactly.

    Columns without any value are left out, so that they appear once they hold one.
    """
    # Plain digits, of which a fraction holds 15 exactly.
    short = lambda c: F.col(c).rlike(PLAIN_NUMBER) & (F.length(c) <= 15)
    exact = {"bigint": lambda c: F.coalesce(F.col(c) == F.col(c).try_cast("bigint").cast("string"), F.lit(False)), "double": short}
    same = lambda c, kind: F.coalesce(F.bool_and(F.when(F.col(c).isNotNull(), exact[kind](c))), F.lit(False))
    values = lambda c: (F.count(c) > 0).alias(f"{c}_any")
    fits = [f(c) for c in columns for f in (values, lambda c: same(c, "bigint").alias(f"{c}_bigint"), lambda c: same(c, "double").alias(f"{c}_double"))]
    found = rows.agg(*fits).first()
    kind = lambda c: next((k for k in ("bigint", "double") if found[f"{c}_{k}"]), "string")
    return rows.select(*[F.col(c).cast(kind(c)).alias(c) if c in columns else c for c in rows.columns if c not in columns or found[f"{c}_any"]])


WHOLE_TYPES = ["tinyint", "smallint", "int", "bigint"]


def common_type(a: str, b: str) -> str:
    """The narrowest Spark type that holds values of both types, else ``string``."""
    pair = {a, b}
    if len(pair) == 1:
        return a
    if pair <= set(WHOLE_TYPES):
        return max(pair, key=WHOLE_TYPES.index)
    if pair <= {*WHOLE_TYPES, "float", "double"}:
        return "double"
    return "timestamp" if pair == {"date", "timestamp"} else "string"


def evolve_schema(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Union a batch into a target, adding new columns and widening types.

    Common columns of different types take the narrowest type that holds both;
    where there is none, both become text. A column is never narrowed.
    """
    t_types, b_types = dict(target.dtypes), dict(batch.dtypes)
    for c in set(t_types) & set(b_types):
        if t_types[c] != b_types[c]:
            wide = common_type(t_types[c], b_types[c])
            target = target.withColumn(c, F.col(c).cast(wide))
            batch = batch.withColumn(c, F.col(c).cast(wide))
    return target.unionByName(batch, allowMissingColumns=True)


# Native catalog types and their Spark types. Types with precision are
# matched on their base name; anything not listed is read as text.
CATALOG_TYPES = {
    "integer": "int",
    "int": "int",
    "int4": "int",
    "bigint": "bigint",
    "int8": "bigint",
    "smallint": "smallint",
    "boolean": "boolean",
    "bit": "boolean",
    "tinyint(1)": "boolean",
    "double precision": "double",
    "float": "double",
    "real": "float",
    "date": "date",
    "timestamp without time zone": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "datetime2": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
    "timestamp_tz": "timestamp",
    "bytea": "binary",
}
DECIMAL_TYPES = ("numeric", "decimal", "number")


def catalog_spark_type(data_type: Column, precision: Column, scale: Column) -> Column:
    """Map a native catalog type name to a Spark type name (unknown: string)."""
    full = F.lower(F.trim(data_type))
    base = F.trim(F.regexp_replace(full, r"\s*\(.*\)\s*$", ""))
    mapping = F.create_map(*[x for k, v in CATALOG_TYPES.items() for x in (F.lit(k), F.lit(v))])
    decimal = F.when(
        base.isin(*DECIMAL_TYPES) & precision.isNotNull(),
        F.format_string("decimal(%d,%d)", precision, F.coalesce(scale, F.lit(0))),
    )
    return F.coalesce(mapping[full], decimal, mapping[base], F.lit("string"))


def specs_from_catalog(columns: DataFrame) -> DataFrame:
    """One row per catalog column with its Spark type and key position."""
    return columns.select(
        "source_system",
        "table_schema",
        "table_name",
        "column_name",
        "ordinal_position",
        catalog_spark_type(F.col("data_type"), F.col("numeric_precision"), F.col("numeric_scale")).alias(
            "spark_type"
        ),
        "key_position",
    )


def as_declared(df: DataFrame, name: str, kind: str) -> Column:
    """Column ``name`` under a declared type, NULL where ``df`` lacks it.

    A time that is declared without a zone is the UTC date and time, whatever the session's zone.
    """
    held = dict(df.dtypes).get(name)
    if held is None:
        return F.lit(None).cast(kind)
    if held == "timestamp" and kind == "timestamp_ntz":
        seconds = (F.unix_micros(name).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.col(name) if held == kind else F.col(name).try_cast(kind)


def table_specs(column_specs: DataFrame) -> DataFrame:
    """One row per source table: ordered key and ordered ``name type`` columns, comma separated."""
    return column_specs.groupBy("source_system", "table_schema", "table_name").agg(
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.when(F.col("key_position").isNotNull(), F.struct("key_position", "column_name")))),
            lambda s: s["column_name"],
        ), ", ").alias("key"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "spark_type"))),
            lambda s: F.concat_ws(" ", s["column_name"], s["spark_type"]),
        ), ", ").alias("columns"),
    )


def snake_case(c: Column) -> Column:
    """``updatedAt`` -> ``updated_at``, ``OrderID`` -> ``order_id``, ``First Name`` -> ``first_name``."""
    s = F.regexp_replace(c, "([a-z0-9])([A-Z])", "$1_$2")
    s = F.regexp_replace(s, "([A-Z])([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(s, "[^A-Za-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.lower(s)


def normalize_names(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename columns to snake case (or lower case); a collision raises."""
    import re as _re

    def snake(name: str) -> str:
        s = _re.sub("([a-z0-9])([A-Z])", r"\1_\2", name)
        s = _re.sub("([A-Z])([A-Z][a-z])", r"\1_\2", s)
        s = _re.sub("[^A-Za-z0-9]+", "_", s).strip("_")
        return s.lower()

    new = [snake(c) if style == "snake" else c.lower() for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after normalising: {new}")
    return df.toDF(*new)


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NaN becomes NULL in floating columns (all of them by default)."""
    floats = [c for c, t in df.dtypes if t in ("double", "float")]
    targets = set(columns if columns is not None else floats)
    return df.select(
        *[F.when(~F.isnan(c), F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def fill_defaults(df: DataFrame, rules: Mapping[str, object]) -> DataFrame:
    """Replace NULLs by per-column defaults; other values are left as they are."""
    return df.select(
        *[F.coalesce(F.col(c), F.lit(rules[c])).alias(c) if c in rules else F.col(c) for c in df.columns]
    )
