"""Loading named tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the session's checkpoint directory.

    Long jobs cut lineage and keep streaming progress in the shared folder the
    cluster names in ``spark.checkpoint.dir``. The folder is never a local
    temporary path chosen here; callers that run locally set the option.
    """
    import uuid

    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    That is the session's checkpoint folder (``spark.checkpoint.dir``) or, where none
    is set, a folder beside the tables of its warehouse.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def stored(frame: DataFrame, purpose: str, split_by: str | None = None) -> DataFrame:
    """Write ``frame`` to a fresh folder of shared storage and read it back, which cuts its lineage.

    With ``split_by``, rows of one value of that column can be read without the others.
    """
    path = work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path, partitionBy=split_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
