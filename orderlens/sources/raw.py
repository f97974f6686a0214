"""Readers for the raw marketplace exports.

Each input is one table under a folder: ``<root>/<name>.parquet`` (a file or a
directory of part files) or ``<root>/<name>.csv``. Columns are bound by name and
cast to the declared schema in ``schemas.RAW_SCHEMAS``.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlens.functions.expressions import null_missing_sql
from orderlens.sources.csv_files import data_files, read_csv_files
from orderlens.sources.schemas import RAW_SCHEMAS


class MissingInputError(FileNotFoundError):
    """A required raw input is absent."""


def _cast_by_name(df: DataFrame, schema: T.StructType, from_text: bool) -> DataFrame:
    exprs = []
    for f in schema.fields:
        c = f"`{f.name}`"
        t = f.dataType.simpleString()
        if from_text and isinstance(f.dataType, T.IntegerType):
            # '2.0' is a valid integer in an export but not a valid Spark int cast.
            e = f"CAST(rint(try_cast({c} AS DOUBLE)) AS INT)"
        elif from_text and not isinstance(f.dataType, T.StringType):
            e = f"try_cast({c} AS {t})"
        else:
            e = f"CAST({c} AS {t})"
        exprs.append(f"{e} AS `{f.name}`")
    return df.selectExpr(*exprs)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """Read one table and bind its declared columns by name.

    A missing declared column raises ``AnalysisException`` or ``ValueError`` here, before any
    job runs. CSV files may each have their own column order.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        return _cast_by_name(df, schema, from_text=False)
    if fmt == "csv":
        return _cast_by_name(read_csv_files(spark, path, schema.names), schema, from_text=True)
    raise ValueError(f"unsupported format {fmt!r}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


@dataclass
class RawInputs:
    """The raw exports under one folder, read with declared schemas.

    Without ``fmt`` each input is Parquet if the folder has it so, else CSV.
    """

    spark: SparkSession
    root: str
    fmt: str | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        path = os.path.join(self.root, f"{name}.")
        csv = self.fmt is None and not _exists(self.spark, path + "parquet") and _exists(self.spark, path + "csv")
        return path + ("csv" if csv else self.fmt or "parquet")

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """The raw input ``name``; raises ``MissingInputError`` if it is absent."""
        if name not in self._cache:
            if not self.has(name):
                raise MissingInputError(f"raw input {name!r} not found at {self.path(name)}")
            try:
                self._cache[name] = read_table(
                    self.spark, self.path(name), RAW_SCHEMAS[name], self.path(name).rpartition(".")[2]
                )
            except (AnalysisException, ValueError) as e:
                raise ValueError(f"raw input {name!r} does not match its declared schema: {e}")
        return self._cache[name]

    def version(self, names: tuple[str, ...] = tuple(RAW_SCHEMAS)) -> str:
        """Changes whenever a file of the named inputs does: a hash of their paths, sizes and times."""
        files = [(name, data_files(self.spark, self.path(name))) for name in sorted(names) if self.has(name)]
        return hashlib.sha1(repr(files).encode()).hexdigest()[:12]

    def optional(self, name: str) -> DataFrame | None:
        return self.table(name) if self.has(name) else None

    def clean(self, name: str) -> DataFrame:
        """``table(name)`` with whole-value missing tokens in text columns read as NULL."""
        return null_missing_tokens(self.table(name))


def null_missing_tokens(df: DataFrame) -> DataFrame:
    """Apply the missing-token rule to every text column (one projection)."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            exprs.append(f"{null_missing_sql(f.name)} AS `{f.name}`")
        else:
            exprs.append(f"`{f.name}`")
    return df.selectExpr(*exprs)
