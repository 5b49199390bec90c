"""Jobs over invoice documents (``invoice_texts``: path, time, per-page text).

The text of a document is its pages joined by newlines; every field is then a
regular-expression or line-wise projection of that text, per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keelson.operators import documents as D
from keelson.operators import incremental as I
from keelson.sources.replica import sync_step
from keelson.tables import table, work_dir


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return D.pdf_text(table(spark, folder, "invoice_texts"))


def pdf_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's joined page text and page count."""
    return _docs(spark, folder).select("doc_id", "text", "page_count")


def invoice_field_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice number, raw dates and header total per document."""
    return D.invoice_fields(_docs(spark, folder)).select(
        "doc_id", "invoice_id", "invoice_date_raw", "due_date_raw", "total_raw"
    )


def invoice_contact_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Address, email, phone, codes and amount in words per document."""
    return D.contact_fields(_docs(spark, folder)).select("doc_id", *D.CONTACT_PATTERNS.keys())


def invoice_totals_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Totals block values per document."""
    return D.totals(_docs(spark, folder)).select("doc_id", *D.TOTAL_LABELS.keys())


def normalize_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``Total amount`` line's written amount as a number."""
    lines = D.labelled_lines(_docs(spark, folder), "Total amount")
    return lines.select("doc_id", "line_no", "raw", D.normalize_amount(F.col("raw")).alias("amount"))


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's invoice date parsed month first."""
    f = D.invoice_fields(_docs(spark, folder))
    return f.select("doc_id", D.normalize_date(F.col("invoice_date_raw")).alias("invoice_date"))


def pdf_files(spark: SparkSession, folder: str, suffix: str = ".pdf") -> DataFrame:
    """Documents whose path ends with the suffix (case-sensitive)."""
    return table(spark, folder, "invoice_texts").filter(F.col("path").endswith(suffix))


def new_files_since(spark: SparkSession, folder: str, cursor: str = "2024-04-01T00:00:00Z", suffix: str = ".pdf") -> DataFrame:
    """New documents after the file cursor, oldest first, with their rank."""
    files = pdf_files(spark, folder, suffix).select("doc_id", "path", "modified_at")
    new = I.since_cursor(files, "modified_at", cursor)
    return I.global_rank(new, [F.col("modified_at"), F.col("path"), F.col("doc_id")], "rank").select(
        "doc_id", "path", "modified_at", "rank"
    )


def invoice_document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """One upserted row per invoice number from new ``.pdf`` documents.

    Documents without a number are written as rejects; the file cursor is saved last.
    """
    reached = pdf_files(spark, folder).agg(F.max("modified_at").alias("cursor"))
    invoices = latest_invoices(spark, folder).drop("items")
    return sync_step(work_dir(spark, "invoice-sync"), invoices, ["invoice_id"], reached, invoice_rejects(spark, folder))


def latest_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice number, from its newest document, with the list of its ``items``."""
    docs = D.pdf_text(pdf_files(spark, folder)).withColumn("items", D.line_items(F.col("text")))
    inv = D.extract_invoices(docs).filter(F.col("invoice_id").isNotNull())
    kept = inv.groupBy("invoice_id").agg(
        F.max_by(
            F.struct("doc_id", "invoice_date", "due_date", "total_amount", "tax_rate", "items"), F.struct("modified_at", "doc_id")
        ).alias("_k")
    )
    return kept.select("invoice_id", "_k.*")


def invoice_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed line items of every invoice, written after the invoices themselves.

    The items of an invoice that is issued again replace all its earlier ones.
    """
    root = work_dir(spark, "invoice-items")
    invoices = sync_step(f"{root}/invoices", latest_invoices(spark, folder), ["invoice_id"], rejects=invoice_rejects(spark, folder))
    items = invoices.select("invoice_id", "doc_id", F.posexplode("items").alias("_at", "_item")).select(
        "invoice_id", (F.col("_at") + 1).cast("int").alias("item_no"), "doc_id", "_item.*"
    )
    reached = pdf_files(spark, folder).agg(F.max("modified_at").alias("cursor"))
    return sync_step(f"{root}/items", items, ["invoice_id"], reached, replaced=invoices)


def invoice_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with no invoice number, set aside with a reason."""
    docs = D.invoice_fields(D.pdf_text(pdf_files(spark, folder)))
    return docs.filter(F.col("invoice_id").isNull()).select("doc_id", "path", F.lit("no_invoice_id").alias("_reason"))


# Reference SQL (DuckDB, tables registered as views under their names).

NEW_PDF_FILES_SQL = """
SELECT doc_id, path, modified_at, row_number() OVER (ORDER BY modified_at, path, doc_id) AS rank
FROM invoice_texts
WHERE suffix(path, '.pdf') AND modified_at > TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

PAGE_TEXT_SQL = """
SELECT doc_id, array_to_string(list_transform(pages, lambda p: coalesce(p, '')), chr(10)) AS text,
       CAST(len(pages) AS INTEGER) AS page_count
FROM invoice_texts
"""
