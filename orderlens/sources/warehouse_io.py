"""Writers and readers for warehouse tables and result files.

Tables are Parquet directories written in overwrite mode, so a rerun replaces an
earlier run instead of appending to it. Results meant for people are headered CSV.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options under which every text value survives a write and a read unchanged:
# commas, doubled quotes, LF and CRLF inside values, and leading or trailing blanks.
CSV_ROUNDTRIP_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str) -> str:
    path = table_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read a warehouse table and bind its columns by name to ``schema``."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a headered CSV folder, replacing an earlier one.

    ``single_file`` is for small summaries only; large tables keep their partitions.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    for k, v in CSV_ROUNDTRIP_OPTIONS.items():
        writer = writer.option(k, v)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` back with its declared schema."""
    reader = spark.read.schema(schema)
    for k, v in CSV_ROUNDTRIP_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.option("mode", "FAILFAST").csv(path)


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write a small completion marker (a one-row JSON folder) through Spark's writer."""
    spark.createDataFrame([(text,)], "status string").coalesce(1).write.mode("overwrite").json(path)


def has_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def written_at(spark: SparkSession, path: str) -> int:
    """When a table was completely written, in milliseconds; 0 if it was not."""
    done = os.path.join(path, "_SUCCESS")
    if not has_marker(spark, path):
        return 0
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(done)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).getModificationTime()


def register_warehouse_views(spark: SparkSession, root: str) -> list[str]:
    """Expose the warehouse tables of ``root`` to SQL as temporary views.

    Registers ``dim_customer``, ``dim_product``, ``dim_seller``, ``fact_orders`` and
    ``fact_marketing_funnel`` (each bound to its declared schema) and the per-order
    funnel view ``v_order_funnel_stages``. Returns the names registered.
    """
    from orderlens.operators.warehouse import order_funnel_stages
    from orderlens.sources.schemas import WAREHOUSE_SCHEMAS

    names = []
    for name, schema in WAREHOUSE_SCHEMAS.items():
        read_table(spark, root, name, schema).createOrReplaceTempView(name)
        names.append(name)
    order_funnel_stages(spark.table("fact_orders")).createOrReplaceTempView("v_order_funnel_stages")
    names.append("v_order_funnel_stages")
    return names
