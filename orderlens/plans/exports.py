"""Load of the original CSV exports into typed tables, with a report of what arrived."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.raw import MissingInputError, RawInputs
from orderlens.sources.schemas import OPTIONAL_INPUTS, REQUIRED_INPUTS
from orderlens.sources.warehouse_io import write_table


def load_exports(spark: SparkSession, raw: RawInputs, out: str) -> DataFrame:
    """Store every raw input as a typed table in ``out`` and return ``column_profile`` of them.

    All inputs are found and their columns bound before anything is written. Missing-value
    texts become NULL; other text stays as it is. The two marketing inputs count only together:
    without one, neither is stored, and what an earlier load stored of them is emptied.
    Every job of this package can read ``out`` as its raw folder.
    """
    missing = [n for n in REQUIRED_INPUTS if not raw.has(n)]
    if missing:
        raise MissingInputError(f"missing required raw inputs: {', '.join(missing)}")
    marketing = all(raw.has(n) for n in OPTIONAL_INPUTS)
    names = REQUIRED_INPUTS + (OPTIONAL_INPUTS if marketing else ())
    tables = {n: raw.clean(n) for n in names}
    stored = RawInputs(spark, out, fmt="parquet")
    if not marketing:
        for name in filter(stored.has, OPTIONAL_INPUTS):
            write_table(spark.createDataFrame([], stored.table(name).schema), out, f"{name}.parquet")
    for name, table in tables.items():
        write_table(table, out, f"{name}.parquet")
    return column_profile({n: RawInputs(spark, out, fmt="parquet").table(n) for n in names})


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and text length of every column of the tables.

    Each column's values are counted once per distinct value first, so a frequent value is
    one row by the time it is shuffled.
    """
    rows = reduce(DataFrame.union, [_values(name, table) for name, table in tables.items()])
    counted = rows.groupBy("table_name", "column_name", "is_text", "value").agg(F.sum("n").alias("n"))
    length = F.when(F.col("is_text"), F.coalesce(F.sum(F.col("n") * F.length("value")), F.lit(0)))
    return counted.groupBy("table_name", "column_name", "is_text").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        length.cast("long").alias("text_length"),
    ).drop("is_text")


def _values(name: str, table: DataFrame) -> DataFrame:
    """One row per value; each column also has a row that counts nothing, for empty tables."""
    def cell(field: T.StructField, value, n: int):
        is_text = isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.lit(is_text).alias("is_text"),
            value.cast("string").alias("value"), F.lit(n).cast("long").alias("n"),
        )

    fields = table.schema.fields
    filled = table.select(F.inline(F.array(*(cell(f, F.col(f.name), 1) for f in fields))))
    blank = table.sparkSession.range(1).select(F.inline(F.array(*(cell(f, F.lit(None), 0) for f in fields))))
    return filled.union(blank).select(F.lit(name).alias("table_name"), "*")
