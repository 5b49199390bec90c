"""keelson: incremental replication and record shaping as Spark DataFrame jobs.

The package turns change feeds, cursors, paged API responses, landed CSV files,
XML feeds and invoice text into keyed replica tables. Every operator is a
function from DataFrames to DataFrames, so Catalyst plans the whole job:
filters reach the Parquet scan, keyed folds use partial aggregation, and only
small, size-bounded sides are broadcast.
"""

__all__ = ["tables", "spec"]
