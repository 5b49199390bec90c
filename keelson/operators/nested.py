"""Nested records: flattening, child tables, JSON packing and path projection.

Records arrive as VARIANT values (parsed JSON) or typed structs. Every
operator is a projection or a generator (``posexplode``/``inline``) over one
record at a time, so it runs in parallel with no shuffle; the only
data-dependent choices (the longest list for positional columns, the field
names of schemaless records) come from one small aggregate each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T


def vget(v: Column, path: str, type_: str = "string") -> Column:
    return F.try_variant_get(v, path, type_)


def _is_container(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.startswith("OBJECT") | t.startswith("ARRAY")


def variant_text(v: Column) -> Column:
    """A variant as text: JSON for objects and lists, the plain value for scalars."""
    return F.when(_is_container(v), F.to_json(v)).otherwise(vget(v, "$", "string"))


def flatten(df: DataFrame, sep: str = "_", max_items: Mapping[str, int] | None = None) -> DataFrame:
    """Recursively flatten struct and array columns into one level.

    Objects give ``a_b`` columns; lists of objects give ``a_0_b``, ``a_1_b``...
    up to the longest list (NULL beyond a row's list); lists of scalars become
    JSON text, NULL when empty. ``max_items`` fixes list widths by column path;
    missing entries are measured with one aggregate over the frame.
    """
    widths = dict(max_items or {})
    object_lists = []

    def walk_lists(prefix: str, path: Column, dt: T.DataType) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                walk_lists(f"{prefix}{sep}{f.name}" if prefix else f.name, path[f.name], f.dataType)
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            object_lists.append((prefix, path))

    for f in df.schema.fields:
        walk_lists(f.name, F.col(f"`{f.name}`"), f.dataType)
    unknown = [(n, p) for n, p in object_lists if n not in widths]
    if unknown:
        row = df.agg(*[F.max(F.size(p)).alias(n) for n, p in unknown]).first()
        widths.update({n: max(int(row[n] or 0), 0) for n, _ in unknown})

    out: list[Column] = []

    def emit(prefix: str, col: Column, dt: T.DataType) -> None:
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                emit(f"{prefix}{sep}{f.name}", col[f.name], f.dataType)
        elif isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType):
            for i in range(widths.get(prefix, 0)):
                emit(f"{prefix}{sep}{i}", F.get(col, i), dt.elementType)
        elif isinstance(dt, T.ArrayType):
            out.append(F.when(F.size(col) > 0, F.to_json(col)).alias(prefix))
        else:
            out.append(col.alias(prefix))

    for f in df.schema.fields:
        emit(f.name, F.col(f"`{f.name}`"), f.dataType)
    return df.select(*out)


def record_fields(df: DataFrame, rec: str) -> list[str]:
    """Top-level field names across all records (one aggregate; names only reach the driver)."""
    schema = df.agg(F.schema_of_variant_agg(F.col(rec)).alias("s")).first()["s"]
    if not schema or not schema.startswith("OBJECT<"):
        return []
    dt = T._parse_datatype_string(schema.replace("OBJECT<", "STRUCT<"))
    return [f.name for f in dt.fields] if isinstance(dt, T.StructType) else []


def flatten_shallow(df: DataFrame, rec: str, fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One level: scalars kept, objects as JSON text, lists joined with ``'; '``.

    Empty or missing objects and lists become ``''``. List elements that are
    objects are joined as their JSON text.
    """
    cols = []
    for name in fields:
        v = vget(F.col(rec), f"$.{name}", "variant")
        t = F.schema_of_variant(v)
        as_list = F.array_join(F.transform(vget(F.col(rec), f"$.{name}", "array<variant>"), variant_text), "; ")
        as_obj = F.when(F.to_json(v) == "{}", F.lit("")).otherwise(F.to_json(v))
        cols.append(
            F.when(t.startswith("ARRAY"), as_list)
            .when(t.startswith("OBJECT"), as_obj)
            .otherwise(vget(F.col(rec), f"$.{name}", "string"))
            .alias(name)
        )
    return df.select(*keep, *cols)


def denormalize(df: DataFrame, rec: str, list_field: str, parent: Mapping[str, Column], child: Mapping[str, str]) -> DataFrame:
    """One row per list element with the parent's fields repeated.

    Parents with an empty or missing list disappear (the inner form of
    ``posexplode``). ``child`` maps output names to ``path:type`` inside an
    element; ``<list>_index`` holds the 0-based position.
    """
    items = vget(F.col(rec), f"$.{list_field}", "array<variant>")
    exploded = df.select(*[c.alias(n) for n, c in parent.items()], F.posexplode(items).alias("_i", "_e"))
    return exploded.select(
        *parent.keys(),
        F.col("_i").cast("int").alias("_index"),
        *[vget(F.col("_e"), f"$.{p.split(':')[0]}", p.split(":")[1]).alias(n) for n, p in child.items()],
    )


def split_parent_child(
    df: DataFrame,
    rec: str,
    key: str,
    list_field: str,
    child_key: str,
    child: Mapping[str, str],
    parent_fields: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """A parent table keeping childless parents, and a child table keyed by parent and child id.

    The parent holds ``parent_fields`` (one level deep, see
    :func:`flatten_shallow`), never the list itself. A child id repeated
    within one list keeps its first element.
    """
    parent = flatten_shallow(df, rec, [f for f in parent_fields if f != list_field], keep=[key])
    kids = denormalize(df, rec, list_field, {key: F.col(key)}, {child_key: f"{child_key}:string", **child})
    first = (
        kids.filter(F.col(child_key).isNotNull())
        .groupBy(key, child_key)
        .agg(F.min_by(F.struct(*child.keys()), F.col("_index")).alias("_c"))
        .select(key, child_key, "_c.*")
    )
    return parent, first


def child_tables(df: DataFrame, rec: str, key: str, table: str, lists: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Each list of objects as rows of a child table ``<table>_<field>``.

    Rows carry ``child_table``, ``_parent_id``, the 0-based ``_index`` and the
    element fields given per list (``name -> path:type``; all lists must give
    the same output names).
    """
    parts = []
    for field, cols in lists.items():
        d = denormalize(df, rec, field, {"_parent_id": F.col(key)}, cols)
        parts.append(d.select(F.lit(f"{table}_{field}").alias("child_table"), "_parent_id", "_index", *cols.keys()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_counts(df: DataFrame, rec: str, lists: Sequence[str]) -> list[Column]:
    """``<field>_count`` per list field: its length, 0 when empty or missing."""
    return [
        F.coalesce(F.size(vget(F.col(rec), f"$.{f}", "array<variant>")), F.lit(0)).alias(f"{f}_count") for f in lists
    ]


def pack_json(v: Column) -> Column:
    """A nested value as one JSON text column, NULL members kept; NULL if missing."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def pluck(items: Column, field: str, sep: str | None = None, type_: str = "string") -> Column:
    """One field from each element, as a list, or joined text when ``sep`` is given."""
    picked = F.transform(items, lambda e: vget(e, f"$.{field}", type_))
    if sep is None:
        return picked
    return F.coalesce(F.array_join(picked, sep), F.lit(""))


def project_paths(rec: Column, mapping: Mapping[str, tuple[str, str, object]]) -> list[Column]:
    """Values renamed out of nested paths: ``name -> (path, type, default)``."""
    cols = []
    for name, (path, type_, default) in mapping.items():
        c = vget(rec, path, type_)
        if default is not None:
            c = F.coalesce(c, F.lit(default))
        cols.append(c.alias(name))
    return cols


def parse_json_cells(df: DataFrame, col: str, members: Mapping[str, str]) -> DataFrame:
    """Parse cells that look like a JSON object; keep the text when parsing fails.

    Adds ``kind`` (``json`` or ``text``) and one column per requested member
    (``name -> type``), NULL for text cells.
    """
    c = F.col(col)
    looks = c.startswith("{") & c.endswith("}")
    v = F.when(looks, F.try_parse_json(c))
    parsed = v.isNotNull() & F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    out = df.withColumn("kind", F.when(parsed, F.lit("json")).otherwise(F.lit("text")))
    for name, type_ in members.items():
        out = out.withColumn(name, F.when(parsed, vget(v, f"$.{name}", type_)))
    return out


def split_entities(df: DataFrame, projections: Mapping[str, Sequence[Column]]) -> dict[str, DataFrame]:
    """One record feeds several one-to-one tables, each a projection of it."""
    return {name: df.select(*cols) for name, cols in projections.items()}


def url_last_segment_id(url: Column) -> Column:
    """The integer after the last ``/`` of a URL (trailing slashes ignored); NULL if not an integer."""
    seg = F.regexp_extract(F.regexp_replace(url, "/+$", ""), "([^/]*)$", 1)
    return F.when(seg.rlike("^[0-9]+$"), (seg).try_cast("bigint"))


def link_table(df: DataFrame, rec: str, key: str, list_field: str, url_field: str = "url", name_field: str = "name") -> DataFrame:
    """Many-to-many rows ``(key, linked id)`` from the URLs of a list's elements.

    Elements whose last URL segment is not an integer are dropped; a repeated
    pair keeps the name of its first element in list order.
    """
    items = denormalize(
        df, rec, list_field, {key: F.col(key)}, {"_url": f"{url_field}:string", "name": f"{name_field}:string"}
    )
    ids = items.withColumn("linked_id", url_last_segment_id(F.col("_url"))).filter(F.col("linked_id").isNotNull())
    return ids.groupBy(key, "linked_id").agg(F.min_by("name", F.col("_index")).alias("name"))
