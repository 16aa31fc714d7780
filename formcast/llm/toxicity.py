"""Toxicity by weak supervision: voters, a generative label model, a linear classifier.

Voters are patterns that a text matches or not: words of an insult lexicon, and word stems
that labelled rows show to mark toxic text in any language. The label model takes the votes
alone: expectation-maximisation estimates how often each voter fires on toxic and on other
texts, and correlated voters (two stems of one word) share their weight. Its posteriors then
train a logistic classifier that scores every text.

Null and empty texts match nothing and get the score of a text without votes. Null labels are
ignored; without labels the lexicon alone decides. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.labelled import SAMPLE_ROWS, fold, labelled_sample
from formcast.llm.text import Words, slices
from formcast.sources.tables import read_table

# Insults, each matched as the beginning of a word.
LEXICON = ("asshole", "bastard", "bitch", "clown", "coward", "cretin", "dimwit", "disgusting", "dumbass",
           "fool", "fuck", "garbage", "idiot", "imbecile", "loser", "lowlife", "maggot", "moron", "pathetic",
           "retard", "scum", "shithead", "stupid", "trash", "vermin", "whore", "worthless")
STEM_BYTES = (4, 5, 6, 8)
STEM_VOTERS = 200
STEM_EVIDENCE = 10


def _stem_hash(word: str, size: int) -> int:
    return int(Words(pa.array([word]), letters=True).stems(size)[1].view(np.int64)[0])


LEXICON_HASHES = {len(w): np.sort(np.array([_stem_hash(w, len(w)) for w in LEXICON if len(w) == n]))
                  for w in LEXICON for n in [len(w)]}


def matches(column: pa.Array, stems: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, stem size and hash of each word that begins with one of ``stems`` (sorted, by size)."""
    words = Words(column, letters=True)
    rows, sizes, found = [], [], []
    for size, wanted in stems.items():
        word, hashes = words.stems(size)
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        hit = wanted[at] == hashes
        rows.append(words.row[word[hit]])
        sizes.append(np.full(hit.sum(), size))
        found.append(hashes[hit])
    return np.concatenate(rows), np.concatenate(sizes), np.concatenate(found)


def telling_stems(sample: DataFrame, voters: int = STEM_VOTERS) -> dict[int, np.ndarray]:
    """The stems that best tell rows of ``label`` 1 from the rest, by size: at most ``voters``.

    A stem must be much commoner in texts of label 1, with ``STEM_EVIDENCE`` nats for it, so that
    none of the many stems of a corpus gets in by chance.
    """
    def list_stems(batches):
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), letters=True)
                label = part.column("label").cast(pa.int32()).to_numpy()
                for size in STEM_BYTES:
                    word, hashes = words.stems(size)
                    pairs = np.unique(np.column_stack([words.row[word], hashes.view(np.int64)]), axis=0)
                    yield pa.record_batch({"size": pa.array(np.full(len(pairs), size, np.int32)),
                                           "stem": pa.array(pairs[:, 1]), "label": pa.array(label[pairs[:, 0]])})

    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not totals[0] or not totals[1]:
        return {}
    share, other = F.col("inside") / totals[0], (F.col("outside") + 0.1) / totals[1]
    best = (sample.select("text", "label").mapInArrow(list_stems, "size int, stem bigint, label int")
            .groupBy("size", "stem").agg(F.sum("label").alias("inside"), F.sum(1 - F.col("label")).alias("outside"))
            .where((F.col("inside") * F.log(share / (share + other) * (1 + totals[1] / totals[0]))
                    >= STEM_EVIDENCE) & (share > 100 * other))
            .orderBy((share * F.log(share / other)).desc(), "size", "stem").limit(voters).collect())
    return {size: np.sort(np.array([r.stem for r in best if r.size == size]))
            for size in sorted({r.size for r in best})}


def merged(*groups: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    return {size: np.unique(np.concatenate([g[size] for g in groups if size in g]))
            for size in sorted({size for g in groups for size in g})}


def label_posteriors(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """The probability that each row is toxic, from a row by voter matrix of matches.

    A voter that does not match abstains; a row on which all abstain is evidence against toxicity,
    as strong as the voters together cover toxic rows. Voters start as better than chance. Voters
    that match the same row share their weight as far as they are correlated among toxic rows.
    """
    votes = np.column_stack([votes, votes.sum(axis=1) == 0])
    rate = np.tile([[0.001], [0.2]], votes.shape[1])
    rate[:, -1] = 0.95, 0.1
    weight = np.ones(votes.shape)
    votes = votes.astype(float)
    for turn in range(rounds):
        odds = np.log(prior / (1 - prior)) + (votes * weight) @ np.log(rate[1] / rate[0])
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for k, share in enumerate((1 - posterior, posterior)):
            rate[k] = (share @ votes + (0.01, 0.5)[k]) / (share.sum() + 5)
        rate[1, :-1] = np.maximum(rate[1, :-1], rate[0, :-1] * 1.5)
        rate = np.clip(rate, 1e-5, 0.999)
        if turn == 0 or turn == rounds // 2:
            apart = (votes - rate[1]) * posterior[:, None] ** 0.5
            spread = apart.T @ apart
            scale = np.sqrt(np.diag(spread)) + 1e-9
            weight = 1 / np.maximum(votes @ np.clip(spread / np.outer(scale, scale), 0, 1), 1)
    return posterior


@dataclass
class ToxicityModel:
    """Weights of the classifier's features: a lexicon match, and each learnt stem."""

    lexicon: dict[int, np.ndarray]
    stems: dict[int, np.ndarray]
    weights: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        """Constant, any lexicon word, any learnt stem, then one column per stem."""
        keys = [(size, stem) for size, some in self.stems.items() for stem in some.tolist()]
        out = np.zeros((len(column), 3 + len(keys)), np.float32)
        out[:, 0] = 1
        out[matches(column, self.lexicon)[0], 1] = 1
        if keys:
            rows, sizes, found = matches(column, self.stems)
            place = {key: 3 + k for k, key in enumerate(keys)}
            out[rows, 2] = 1
            out[rows, [place[key] for key in zip(sizes.tolist(), found.tolist())]] = 1
        return out

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(column) @ self.weights, -50, 50)))


def _logistic(rows: np.ndarray, target: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Weights of a logistic model fitted to probabilities by Newton steps.

    The first three features, which stand for many voters each, are hardly held back.
    """
    weights = np.zeros(rows.shape[1])
    keep = np.full(rows.shape[1], ridge)
    keep[:3] = 0.01
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (guess - target) + keep * weights
        curve = (rows * (guess * (1 - guess))[:, None]).T @ rows + np.diag(keep)
        weights -= np.clip(np.linalg.solve(curve, slope), -3, 3)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled rows; ``labels`` has ``doc_id`` and ``label`` 0 or 1."""
    sample = labelled_sample(docs, labels, limit)
    blank = ToxicityModel(LEXICON_HASHES, telling_stems(sample), np.zeros(0))

    def vote(batches):
        for batch in batches:
            for part in slices(batch):
                rows = blank.features(part.column("text")).astype(np.uint8)
                yield pa.record_batch({"label": part.column("label").cast(pa.int32()),
                                       "votes": pa.array([r.tobytes() for r in rows])})

    got = sample.select("text", "label").mapInArrow(vote, "label int, votes binary").toArrow()
    width = 3 + sum(map(len, blank.stems.values()))
    if not got.num_rows:
        return ToxicityModel(blank.lexicon, blank.stems, np.eye(1, width, 1)[0] * 5 - np.eye(1, width)[0] * 3)
    # One made-up toxic row with a lexicon word keeps its weight where no labelled text has one.
    rows = np.concatenate([np.frombuffer(b"".join(got.column("votes").to_pylist()), np.uint8).reshape(-1, width),
                           np.eye(1, width, 1, dtype=np.uint8) + np.eye(1, width, 0, dtype=np.uint8)])
    prior = (got.column("label").to_numpy().sum() + 1) / (len(rows) + 10)
    votes = np.delete(rows, [0, 2], axis=1)
    return ToxicityModel(blank.lexicon, blank.stems,
                         _logistic(rows.astype(float), label_posteriors(votes, prior)))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; ``text`` is read, not kept."""
    rest = [c for c in docs.columns if c != "text"]

    def rate(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in rest), pa.array(model.score(part.column("text")), pa.float64())],
                    names=[*rest, "score"])

    return docs.mapInArrow(rate, docs.drop("text").limit(0).withColumn("score", F.lit(0.0)).schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three of four folds of the labelled rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
              .select("doc_id", F.col("toxic").alias("label")))
    held_out = docs.withColumn("held_out", fold("doc_id", 4) == 2)
    return (with_toxicity(held_out, fit_toxicity(docs, labels))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
