"""CSV exports in any number of files, each with its own column order.

Spark binds the columns of a CSV read by their position, so files that order their columns
differently must not be read together. An index of headers groups the files; every group is
read with its own order, and the groups are united by name.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Options that keep quoted commas, doubled quotes and line breaks inside one value.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
}
#: Files whose headers are read at once.
READERS = 32


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, bytes, modification time in milliseconds) of a file or of all data files in a folder, by path."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = root.getFileSystem(spark._jsc.hadoopConfiguration())
    top, found = system.getFileStatus(root).getPath().toUri().getPath(), []
    listing = system.listFiles(root, True)
    while listing.hasNext():
        status = listing.next()
        below = status.getPath().toUri().getPath()[len(top) :]
        if not any(part.startswith(("_", ".")) for part in below.split("/")):
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names of one CSV file, compressed or not; line breaks in quoted names are kept."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        text = reader.readLine() or ""
        while text.count('"') % 2 and (more := reader.readLine()) is not None:
            text += "\n" + more
    finally:
        reader.close()
    return tuple(next(csv.reader([text.removeprefix("﻿")]), ()))


def header_index(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a table by their header; files without a byte hold nothing and are left out."""
    files = [file for file, size, _ in data_files(spark, path) if size]
    with ThreadPoolExecutor(READERS) as pool:
        headers = list(pool.map(lambda file: read_header(spark, file), files))
    index: dict[tuple[str, ...], list[str]] = {}
    for file, header in zip(files, headers, strict=True):
        index.setdefault(header, []).append(file)
    return index


def read_csv_files(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The named columns of all files of a table as text, bound by each file's own header.

    Raises ValueError, before any row is read, if a file lacks one of the columns or has it
    twice. Other columns are ignored.
    """
    index = header_index(spark, path)
    for header, files in index.items():
        wrong = [name for name in columns if header.count(name) != 1]
        if wrong:
            raise ValueError(f"{files[0]} does not have exactly one column {wrong[0]!r}")
    if not index:
        raise ValueError(f"{path} has no file with a header")
    parts = []
    for header, files in index.items():
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        rows = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(files)
        parts.append(rows.select(*(F.col(f"c{header.index(name)}").alias(name) for name in columns)))
    return reduce(DataFrame.union, parts)
