"""Helpers for jobs that produce files: existence checks and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def ensure_absent(spark: SparkSession, paths: list[str]) -> None:
    """Raises FileExistsError naming the first of ``paths`` that already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming state.

    ``spark.checkpoint.dir`` names it. Where that is unset, a folder under the
    session's warehouse is used, which all executors share as well.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"


def new_table_path(spark: SparkSession) -> str:
    """A path in the shared folder that nothing else uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Lets a table that was written to a ``new_table_path`` go when the application ends."""
    fs, p = _fs_path(spark, path)
    fs.deleteOnExit(p)


def checkpointed(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialises a DataFrame once, as Parquet in the shared folder, and cuts its lineage.

    A lost executor never forces the inputs to be read again, and Spark knows
    the true size of the table when it plans the joins that follow. The files
    go when the application ends.
    """
    path = new_table_path(spark)
    df.write.parquet(path)
    delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
