"""Where jobs keep intermediate and final data.

Intermediate results that are read many times (k-means points, scored reviews) are
cut from their lineage with a reliable checkpoint in the folder the session names in
``spark.checkpoint.dir``; a lost executor then costs a re-read, not a recompute of
the whole plan. Without a checkpoint folder they are persisted in memory and disk.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.orderlens.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return spark.sparkContext.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df`` from its lineage: a reliable checkpoint if possible, else persist."""
    if checkpoint_dir(df.sparkSession):
        # Cached first, so the checkpoint writes what one pass computed instead of
        # running the plan a second time for the write.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs.

    ``spark.orderlens.output.dir`` when set; else beside the session's checkpoint
    folder; else under the session's table warehouse (``spark.sql.warehouse.dir``),
    which a cluster points at shared storage.
    """
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d
    cp = checkpoint_dir(spark)
    if cp:
        return os.path.join(os.path.dirname(cp.rstrip("/")), "orderlens-output")
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "orderlens-output")


def run_dir(spark: SparkSession, name: str, raw_dir: str) -> str:
    """Where the job ``name`` keeps its results for one raw folder, the same on every run.

    A rerun so overwrites what it wrote before, or resumes it.
    """
    source = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), name, source)
