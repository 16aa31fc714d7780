"""Writing tables, exports and documents.

Writers never delete a path they were given. A job that "replaces" an export
writes a new version folder under the export root and then points the
root's ``_CURRENT`` marker at it; readers follow the marker. Each append is a
folder of its own inside the table's folder and counts once it is complete.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_MARKER = "_CURRENT"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the stored table.

    Reading the written files back cuts the lineage, so later stages start from
    the stored table rather than recomputing the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df`` to the table at ``path``, as a whole or not at all.

    The rows go to a new folder. Spark writes its ``_SUCCESS`` file when all of them are in place, and
    :func:`read_appended` passes over folders without one, so an append that was cut short leaves nothing behind."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, f"append={uuid.uuid4().hex}"))


def read_appended(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The rows of all complete appends to the table at ``path``; None if there are none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [str(status.getPath().getParent()) for status in found or []]
    if not folders:
        return None
    reader = spark.read.option("basePath", path)
    rows = (reader if schema is None else reader.schema(schema)).parquet(*sorted(folders)).drop("append")
    return rows if schema is None else rows.select(*schema.names)


def _write_marker(spark: SparkSession, root: str, version: str) -> None:
    """Record the current version folder of an export root.

    The marker is a one-line text dataset written into a new folder, so it is
    published by the same file committer as the data it points at.
    """
    marker = os.path.join(root, _MARKER, version)
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(marker)


def current_version(spark: SparkSession, root: str) -> str:
    """The newest version folder published under an export root."""
    versions = spark.read.text(os.path.join(root, _MARKER, "*")).collect()
    if not versions:
        raise FileNotFoundError(f"no published version under {root}")
    return os.path.join(root, max(r.value for r in versions))


def publish_csv(df: DataFrame, root: str, order_by: list[str]) -> str:
    """Export ``df`` as one sorted CSV export with a header and ISO dates; the new
    version replaces the previous export for readers. Returns the version folder.

    The sort is a global range-partitioned sort, so the part files of the
    version folder, read in name order, are in sorted order; no single task
    holds the whole export.
    """
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = os.path.join(root, version)
    (df.orderBy(*order_by).write
       .option("header", True)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
       .csv(path))
    _write_marker(df.sparkSession, root, version)
    return path


def read_csv_export(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the current CSV export with declared types (ids keep leading zeros)."""
    return (spark.read.schema(schema).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(current_version(spark, root)))


def write_json_documents(df: DataFrame, path: str, schema: StructType | None = None) -> DataFrame:
    """Write nested documents as JSON lines with explicit nulls; return them read back
    with ``schema`` (default: the written one)."""
    df.write.option("ignoreNullFields", False).json(path)
    return df.sparkSession.read.schema(schema or df.schema).json(path)
