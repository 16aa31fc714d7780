"""Labelled rows for training: held-out folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLE_ROWS = 20_000


def fold(key: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its key, as text, modulo ``folds``; null keys are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)), F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``limit`` labelled rows, chosen by hash.

    ``labels`` has ``doc_id`` and ``label``. The limit bounds what training holds in memory
    and what is broadcast, so texts are joined where they lie instead of being shuffled.
    """
    chosen = (labels.where("label is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
