"""Jobs over raw paged REST responses (``api_responses``).

Records are unwrapped from each response body's results array, keyed by
their endpoint's id field (with a fallback field), and de-duplicated to the
latest copy. The jobs then reshape those records: flattening, child tables,
link tables, JSON packing and path projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.operators import nested as N
from keelson.sources import api as A
from keelson.sources.replica import sync_step
from keelson.tables import table, work_dir

# Lists of objects per endpoint that become child tables.
CHILD_LISTS = {"recalls": ("products",), "products": ("ingredients", "related"), "reports": ()}
# Members of their elements, with the types they are stored as.
CHILD_FIELDS = {"product_code": "string", "quantity": "bigint", "name": "string", "strength": "string", "url": "string"}

# Typed shape of a recall record, used when flattening it into columns.
RECALL_SCHEMA = (
    "struct<recall_number string, product_description string, status string, classification string, "
    "report_date string, firm struct<name string, address struct<city string, country string>>, "
    "products array<struct<product_code string, quantity bigint>>, tags array<string>, "
    "counts struct<number_injured bigint, number_reports bigint>>"
)

FLAT_RECALL_COLUMNS = [
    "recall_key", "recall_number", "product_description", "status", "classification", "report_date",
    "firm_name", "firm_address_city", "firm_address_country",
    "products_0_product_code", "products_0_quantity", "products_1_product_code", "products_1_quantity",
    "products_2_product_code", "products_2_quantity", "tags", "counts_number_injured", "counts_number_reports",
]


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "api_responses")


def unwrap_api_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every fitting response body (repeats kept)."""
    recs = A.unwrap_records(_responses(spark, folder), keep=("response_id", "endpoint"))
    return recs.select("response_id", "endpoint", "pos", "record_key")


def rejected_api_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Bodies that are not JSON objects with a results array, with a reason."""
    return A.rejected_bodies(_responses(spark, folder))


def fallback_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's key and whether it came from the primary or the fallback field."""
    recs = A.unwrap_records(_responses(spark, folder), keep=("response_id", "endpoint"))
    return recs.select("response_id", "pos", "record_key", "key_source")


def paged_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Page offsets to request for each first page, from its limit and total."""
    return A.paged_scan_plan(_responses(spark, folder))


def page_chain_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Responses reached from each first page by following next-page links."""
    return A.follow_chains(_responses(spark, folder))


def kept_records(spark: SparkSession, folder: str, endpoint: str, by: str | None = None) -> DataFrame:
    return A.endpoint_records(_responses(spark, folder), endpoint, by)


def api_endpoint_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Parents per endpoint after de-duplication, with their child row counts."""
    parents, _ = sync_endpoints(spark, folder)
    return parents.select("endpoint", "record_key", "fetched_at", "child_rows")


def endpoint_child_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of the endpoints' lists of objects, as rows of child tables ``<endpoint>_<list>``."""
    _, children = sync_endpoints(spark, folder)
    return children.select("child_table", "_parent_id", "_index", *CHILD_FIELDS)


def sync_endpoints(spark: SparkSession, folder: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parent and child tables of all endpoints, as written.

    Unreadable bodies and records without a key are written first, as rejects, then the
    parents (one table per endpoint), their children, and at last each endpoint's
    cursor. The children of a record that arrives again replace its earlier ones.
    ``root`` is the folder of the stored tables (default: a new one).
    """
    root = root or work_dir(spark, "endpoint-sync")
    found = A.unwrap_records(_responses(spark, folder))
    rejects = A.rejected_bodies(_responses(spark, folder)).unionByName(A.keyless_records(found), allowMissingColumns=True)
    records = A.latest_records(found).checkpoint()
    child_rows, children = F.lit(0), None
    for endpoint, lists in CHILD_LISTS.items():
        if not lists:
            continue
        own = records.filter(F.col("endpoint") == endpoint)
        rows = N.child_tables(own, "rec", "record_key", endpoint, dict.fromkeys(lists, {n: f"{n}:{kind}" for n, kind in CHILD_FIELDS.items()}))
        rows = rows.withColumn("endpoint", F.lit(endpoint))
        children = rows if children is None else children.unionByName(rows)
        sizes = [F.coalesce(F.size(A.vget(F.col("rec"), f"$.{name}", "array<variant>")), F.lit(0)) for name in lists]
        child_rows = F.when(F.col("endpoint") == endpoint, sum(sizes[1:], sizes[0])).otherwise(child_rows)
    parents = records.select(
        "endpoint", "record_key", "fetched_at", child_rows.cast("int").alias("child_rows"), F.to_json("rec").alias("record")
    )
    cursors = endpoint_cursors(spark, folder)
    written = sync_step(f"{root}/parents", parents, ["endpoint", "record_key"], rejects=rejects, table_column="endpoint")
    children = sync_step(
        f"{root}/children", children, ["endpoint", "_parent_id"],
        replaced=parents.withColumnRenamed("record_key", "_parent_id"), table_column="child_table",
    )
    sync_step(f"{root}/cursors", cursors, ["endpoint"])
    return written, children


def open_page_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Page requests that no readable response has answered, saved for the next run to start from."""
    requests = A.page_requests(_responses(spark, folder))
    still_open = requests.filter(~F.col("answered")).drop("answered")
    return sync_step(work_dir(spark, "open-requests"), still_open, ["request_url"], replaced=requests)


def endpoint_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid record date seen per endpoint, saved as its cursor."""
    recs = A.unwrap_records(_responses(spark, folder))
    date_field = {"recalls": "report_date", "products": "updated", "reports": "received_date"}
    d = F.lit(None).cast("string")
    for ep, f in date_field.items():
        d = F.when(F.col("endpoint") == ep, A.vget(F.col("rec"), f"$.{f}")).otherwise(d)
    parsed = F.when(F.length(d) == 8, F.try_to_timestamp(d, F.lit("yyyyMMdd"))).otherwise(F.try_to_timestamp(d))
    return recs.groupBy("endpoint").agg(F.max(F.when(parsed.isNotNull(), d)).alias("cursor"))


def flatten_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recall records flattened recursively into columns."""
    recs = kept_records(spark, folder, "recalls")
    typed = recs.select(
        F.col("record_key").alias("recall_key"), F.try_variant_get(F.col("rec"), "$", RECALL_SCHEMA).alias("r")
    ).select("recall_key", "r.*")
    flat = N.flatten(typed, max_items={"products": 3})
    cols = [F.col(c) if c in flat.columns else F.lit(None).alias(c) for c in FLAT_RECALL_COLUMNS]
    out = flat.select(*cols)
    types = {c: ("bigint" if c.endswith(("quantity", "injured", "reports")) else "string") for c in FLAT_RECALL_COLUMNS}
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in FLAT_RECALL_COLUMNS])


def flatten_one_level(spark: SparkSession, folder: str) -> DataFrame:
    """Product records one level deep: objects and lists as text."""
    recs = kept_records(spark, folder, "products")
    fields = ["product_id", "product_ndc", "brand_name", "dosage", "ingredients", "related", "routes", "updated"]
    flat = N.flatten_shallow(recs.withColumnRenamed("record_key", "product_key"), "rec", fields, keep=["product_key"])
    return flat.withColumn("dosage", F.coalesce("dosage", F.lit(""))).withColumn(
        "ingredients", F.coalesce("ingredients", F.lit(""))
    ).withColumn("related", F.coalesce("related", F.lit(""))).withColumn("routes", F.coalesce("routes", F.lit("")))


def denormalize_children(spark: SparkSession, folder: str) -> DataFrame:
    """One row per recalled product with its recall's fields repeated."""
    recs = kept_records(spark, folder, "recalls")
    parent = {
        "recall_key": F.col("record_key"),
        "status": A.vget(F.col("rec"), "$.status"),
        "classification": A.vget(F.col("rec"), "$.classification"),
        "rec": F.col("rec"),
    }
    d = N.denormalize(
        recs, "rec", "products", parent, {"product_code": "product_code:string", "quantity": "quantity:bigint"}
    )
    return d.select("recall_key", "status", "classification", F.col("_index").alias("product_index"), "product_code", "quantity")


def split_parent_child(spark: SparkSession, folder: str) -> DataFrame:
    """Child table of recall products keyed by recall and product code, written after the recalls."""
    parents, children = split_recalls(spark, folder)
    return write_parent_child(parents, children, "recall_key", work_dir(spark, "recalls"))


def write_parent_child(parents: DataFrame, children: DataFrame, key: str, root: str) -> DataFrame:
    """Upsert parents by ``key``, then replace all their children; returns the stored children."""
    written = sync_step(f"{root}/parents", parents, [key])
    return sync_step(f"{root}/children", children, [key], replaced=written)


def report_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """The reactions nested in each report's patient, as a child table written after the reports."""
    reports = kept_records(spark, folder, "reports")
    parents = reports.select(F.col("record_key").alias("_parent_id"), "fetched_at", F.to_json("rec").alias("record"))
    reactions = N.denormalize(
        reports, "rec", "patient.reactions", {"_parent_id": F.col("record_key")}, {"term": "term:string", "outcome": "outcome:bigint"}
    )
    return write_parent_child(parents, reactions.select("_parent_id", "_index", "term", "outcome"), "_parent_id", work_dir(spark, "reports"))


def split_recalls(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Recall parents (childless ones kept, without products) and their product children."""
    recs = kept_records(spark, folder, "recalls").withColumnRenamed("record_key", "recall_key")
    parent_fields = ["recall_number", "product_description", "status", "classification", "report_date", "firm", "tags", "counts"]
    return N.split_parent_child(
        recs, "rec", "recall_key", "products", "product_code", {"quantity": "quantity:bigint"}, parent_fields
    )


def extract_child_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows of products' ingredient and related lists."""
    recs = kept_records(spark, folder, "products")
    lists = {"ingredients": {"name": "name:string"}, "related": {"name": "name:string"}}
    return N.child_tables(recs, "rec", "record_key", "products", lists)


def product_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Product parents with a count per child list (0 for empty lists)."""
    recs = kept_records(spark, folder, "products")
    return recs.select(F.col("record_key").alias("product_key"), *N.list_counts(recs, "rec", ["ingredients", "related"]))


def pack_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each report's patient object kept as JSON text, NULL members included."""
    recs = kept_records(spark, folder, "reports")
    patient = A.vget(F.col("rec"), "$.patient", "variant")
    return recs.select(F.col("record_key").alias("report_key"), N.pack_json(patient).alias("patient_json"))


def pluck_child_field(spark: SparkSession, folder: str) -> DataFrame:
    """Each recall's product codes joined in list order."""
    recs = kept_records(spark, folder, "recalls")
    items = A.vget(F.col("rec"), "$.products", "array<variant>")
    return recs.select(F.col("record_key").alias("recall_key"), N.pluck(items, "product_code", ", ").alias("product_codes"))


def project_nested_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Report fields renamed out of nested paths, with defaults."""
    recs = kept_records(spark, folder, "reports", by="report_id")
    mapping = {
        "received_date": ("$.received_date", "string", None),
        "age": ("$.patient.age", "bigint", None),
        "sex": ("$.patient.sex", "string", "U"),
        "sender_org": ("$.sender.organization", "string", ""),
    }
    reactions = F.coalesce(F.size(A.vget(F.col("rec"), "$.patient.reactions", "array<variant>")), F.lit(0))
    return recs.select(
        F.col("record_key").alias("report_id"), *N.project_paths(F.col("rec"), mapping), reactions.cast("int").alias("reaction_count")
    )


def url_link_table(spark: SparkSession, folder: str) -> DataFrame:
    """Product-to-ingredient links, the ingredient id taken from each related URL."""
    recs = kept_records(spark, folder, "products").withColumnRenamed("record_key", "product_key")
    links = N.link_table(recs, "rec", "product_key", "related")
    return links.select("product_key", F.col("linked_id").alias("ingredient_id"), "name")
