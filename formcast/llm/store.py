"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.session import run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()     # where each stored table lies


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove a query's shuffle files when it ends, and not at some later garbage collection."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet in the shared folder and return the written table.

    Later steps read the copy, so a lost executor costs them no recomputation.
    """
    spark = frame.sparkSession
    path = run_dir(spark, name)
    with shuffles_removed(spark):
        frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _PATHS[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_PATHS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def small_or_shuffled(table: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few columns for broadcast if it has at most ``rows`` rows.

    A larger one is joined by shuffling both sides.
    """
    return F.broadcast(table) if table.count() <= rows else table
