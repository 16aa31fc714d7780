"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of a text. Its covariance is shrunk
toward the pooled diagonal, factored once, and reused for every row: a score comes from the
difference of the two log densities. A text without words gets the statistics of an empty
text and a score like any other. Null labels are ignored. Without labels of both classes
every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.labelled import SAMPLE_ROWS, fold, labelled_sample
from formcast.llm.text import Words, row_sums, slices
from formcast.sources.tables import read_table

_KINDS = ("#$%&*<>|", "!?", ".,;:'\"()-", "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "\n")
_IS_KIND = [np.isin(np.arange(256), list(kind.encode())) for kind in _KINDS]
STATISTICS = 12


def document_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text: lengths, kinds of characters, repetition."""
    words = Words(column)
    hashes = words.hashes(fold_case=True)
    many = np.maximum(words.count, 1)
    size = np.diff(words.text_at)
    kinds = [row_sums(kind[words.data], words.text_at) for kind in _IS_KIND]
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
    # A row number over the top bits of the hash: one sort counts distinct words in every row.
    keys = np.sort((words.row.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(size))
    return np.column_stack([
        np.log1p(words.count), np.log1p(size / many),
        *(np.log(kind / many + 0.02) for kind in kinds),
        np.log(row_sums(again, words.word_at) / many + 0.02),
        np.log((distinct + 1) / (many + 1)), np.log1p(distinct),
        np.log((kinds[4] + 1) / (size + 10))])


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors, log determinants and priors of the classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> Discriminant | None:
        groups = [rows[labels == k] for k in (0, 1)]
        if min(map(len, groups)) == 0:
            return None
        pooled = np.diag(np.mean([np.var(g, axis=0) for g in groups], axis=0) + 1e-3)
        means, whiten, offsets = [], [], []
        for group in groups:
            mean = group.mean(axis=0)
            share = min(1.0, shrinkage + rows.shape[1] / (rows.shape[1] + len(group)))
            spread = (1 - share) * (group - mean).T @ (group - mean) / len(group) + share * pooled
            factor = np.linalg.cholesky(spread)
            means.append(mean)
            whiten.append(np.linalg.inv(factor))
            offsets.append(np.log(len(group) / len(rows)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiten), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        logs = [self.offsets[k] - 0.5 * (((rows - self.means[k]) @ self.whiten[k].T) ** 2).sum(axis=1)
                for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> Discriminant | None:
    """Fit on at most ``limit`` labelled rows; ``labels`` has ``doc_id`` and ``label`` 0 or 1."""
    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                rows = document_statistics(part.column("text"))
                yield pa.record_batch({"label": part.column("label").cast(pa.int32()),
                                       "row": pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), STATISTICS)
                                       .cast(pa.list_(pa.float64()))})

    got = (labelled_sample(docs, labels, limit).select("text", "label")
           .mapInArrow(measure, "label int, row array<double>").toArrow())
    rows = np.array(got.column("row").to_pylist(), float).reshape(-1, STATISTICS)
    return Discriminant.fit(rows, got.column("label").to_numpy())


def with_quality(docs: DataFrame, model: Discriminant | None) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality; ``text`` is read, not kept."""
    rest = [c for c in docs.columns if c != "text"]

    def rate(batches):
        for batch in batches:
            for part in slices(batch):
                score = (np.full(part.num_rows, 0.5) if model is None
                         else model.score(document_statistics(part.column("text"))))
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in rest), pa.array(score)],
                                                 names=[*rest, "score"])

    return docs.mapInArrow(rate, docs.drop("text").limit(0).withColumn("score", F.lit(0.0)).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two of three folds of the labelled rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
              .select("doc_id", F.col("quality").alias("label")))
    held_out = docs.withColumn("held_out", fold("doc_id", 3) == 1)
    return (with_quality(held_out, fit_quality(docs, labels))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
