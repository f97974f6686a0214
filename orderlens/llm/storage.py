"""Intermediate tables and files in the folder that the driver shares with its executors."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`; a new temporary folder only in local mode.

    Raises on a cluster without that setting, where executors could not see each
    other's files.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='run-')}")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write a table once and read it back, so later uses neither recompute nor lose it.

    Its files go when the session's process ends, or earlier by `discard`.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path), path


def new_column(table: DataFrame, name: str) -> str:
    """The name, or one made from it, that no column of the table has; capitals do not count."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_written_order(table: DataFrame) -> DataFrame:
    """A table read from files, its rows and partitions again in the order in which they were written.

    Reading deals files out by size. Names count up with the partitions that were written.
    """
    name = F.col("_metadata.file_name")
    order = [F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long"), name, F.col("_metadata.row_index")]
    keys = [new_column(table, f"written_{i}") for i in range(len(order))]
    placed = table.select("*", *(column.alias(key) for column, key in zip(order, keys, strict=True)))
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop(*keys)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that `store` wrote in this run and nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
