"""Mix documents to target weights by soft membership in domains.

A classifier learnt from a labelled table gives each document a probability for each domain.
Each document then gets a rate, how often to use it, so that the expected tokens of each domain
(rate x tokens x probability) match the targets. The rates solve a nonnegative least-squares
problem by projected gradient. A step needs only the domains' totals, one small row that Spark
sums, and a document's rate follows from its own row and the steps so far; so no state is kept
between steps and lost executors cost nothing.

Null and empty texts have no tokens; their rate follows from their domain probabilities all the
same. Without labels every document has rate 1. Targets that no nonnegative rates reach are
approached as closely as possible. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from formcast.llm.labelled import SAMPLE_ROWS, labelled_sample
from formcast.llm.quality import document_statistics
from formcast.llm.store import stored
from formcast.llm.text import Words, slices
from formcast.llm.toxicity import LEXICON_HASHES, matches, merged, telling_stems
from formcast.sources.tables import read_table

DOMAINS = ("clean", "low_quality", "toxic")
TARGETS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}
STEPS = 40


@dataclass
class DomainModel:
    """A softmax classifier over document statistics and marked words."""

    marks: dict[int, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        marked = np.bincount(matches(column, self.marks)[0], minlength=len(column)) > 0
        return np.column_stack([document_statistics(column), marked])

    def posteriors(self, column: pa.Array) -> np.ndarray:
        return _softmax(_expanded((self.features(column) - self.centre) / self.scale) @ self.weights)


def _expanded(rows: np.ndarray) -> np.ndarray:
    """Constant, linear and squared terms; unusual values are cut at eight deviations."""
    rows = np.clip(rows, -8, 8)
    return np.column_stack([np.ones(len(rows)), rows, rows ** 2])


def _softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, domains: DataFrame, limit: int = SAMPLE_ROWS) -> DomainModel | None:
    """Fit on at most ``limit`` rows of ``domains`` (``doc_id``, and ``label`` as a place in DOMAINS)."""
    sample = labelled_sample(docs, domains, limit)
    marks = merged(LEXICON_HASHES, telling_stems(sample.withColumn("label", (F.col("label") == 2).cast("int"))))
    blank = DomainModel(marks, np.zeros(0), np.zeros(0), np.zeros(0))

    def measure(batches):
        for batch in batches:
            for part in slices(batch):
                rows = blank.features(part.column("text"))
                yield pa.record_batch({"label": part.column("label").cast(pa.int32()),
                                       "row": pa.array(list(rows), pa.list_(pa.float64()))})

    got = sample.select("text", "label").mapInArrow(measure, "label int, row array<double>").toArrow()
    if not got.num_rows:
        return None
    rows, label = np.array(got.column("row").to_pylist()), got.column("label").to_numpy()
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    rows, truth = _expanded((rows - centre) / scale), np.eye(len(DOMAINS))[label]
    weights = np.zeros((rows.shape[1], len(DOMAINS)))
    curve = np.linalg.inv(rows.T @ rows / (2 * len(rows)) + 1e-3 * np.eye(rows.shape[1]))
    for _ in range(300):
        weights -= curve @ (rows.T @ (_softmax(rows @ weights) - truth) / len(rows) + 1e-4 * weights)
    return DomainModel(marks, centre, scale, weights)


def with_domains(docs: DataFrame, model: DomainModel | None) -> DataFrame:
    """Add ``tokens`` (words) and ``domains``, the probability of each of ``DOMAINS``."""
    def classify(batches):
        for batch in batches:
            for part in slices(batch):
                text = part.column("text")
                shares = (np.full((part.num_rows, len(DOMAINS)), 1 / len(DOMAINS)) if model is None
                          else model.posteriors(text))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(Words(text).count.astype(np.int64)),
                     pa.array(list(shares), pa.list_(pa.float64()))], names=[*part.schema.names, "tokens", "domains"])

    docs = docs.drop("tokens", "domains", "rate", "copies")
    return docs.mapInArrow(classify, docs.limit(0).withColumns(
        {"tokens": F.lit(0).cast("bigint"), "domains": F.array().cast("array<double>")}).schema)


def with_rates(frame: DataFrame, steps: list[np.ndarray]) -> DataFrame:
    """Add ``rate``: from 1, each step subtracts what the document's domains have too much of."""
    def follow(batches):
        for batch in batches:
            shares = np.array(batch.column("domains").to_pylist()).reshape(-1, len(DOMAINS))
            rate = np.ones(len(shares))
            for step in steps:
                rate = np.maximum(rate - shares @ step, 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rate)], names=[*batch.schema.names, "rate"])

    return frame.mapInArrow(follow, frame.limit(0).withColumn("rate", F.lit(0.0)).schema)


def fit_rates(frame: DataFrame, targets: dict[str, float], tolerance: float = 0.002) -> list[np.ndarray]:
    """The steps of projected gradient that bring the domains' token shares to ``targets``.

    The total number of tokens stays as it is. A step is scaled by the domains' overlap among the
    documents still in use, whose rates can answer it. Stops when no domain is off by more than
    ``tolerance`` of the total.
    """
    k = range(len(DOMAINS))
    share = [F.col("domains")[i] for i in k]
    used = F.when(F.col("rate") > 0, F.col("tokens")).otherwise(0)
    goal, steps = np.array([targets[name] for name in DOMAINS]), []
    for _ in range(STEPS):
        sums = with_rates(frame, steps).agg(F.sum("tokens"), *(F.sum(F.col("rate") * F.col("tokens") * x) for x in share),
                                            *(F.sum(used * share[i] * share[j]) for i in k for j in k)).first()
        if not sums[0]:
            break
        now = np.array(sums[1:]) / sums[0]
        off = now[:len(goal)] - goal
        if np.abs(off).max() <= tolerance:
            break
        steps.append(np.linalg.pinv(now[len(goal):].reshape(len(goal), -1), rcond=1e-9) @ off)
    return steps


def copies_of(rate: Column, key: Column) -> Column:
    """Whole copies: the rate rounded up or down at random by a hash of the row, right on average."""
    chance = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + chance).cast("int")


def labelled_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, else of low quality, else clean."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1)
                         .when((F.col("toxic") == 0) & (F.col("quality") == 1), 0).alias("label"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """``docs`` without ``text``, with domain probabilities, ``rate`` and ``copies``."""
    model = fit_domains(docs, labelled_domains(labels))
    known = stored(with_domains(docs, model).drop("text"), "domains")
    return (with_rates(known, fit_rates(known, targets) if model else [])
            .withColumn("copies", copies_of(F.col("rate"), F.col("doc_id"))))


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that clean text makes up 95% of the tokens."""
    out = mixed(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    names = [F.col("domains")[k].alias(f"p_{name}") for k, name in enumerate(DOMAINS)]
    return out.select("doc_id", "tokens", *names, "rate", "copies")
