"""Language identification of texts that may mix languages.

Each language has character trigram frequencies, learnt from labelled texts. A text's words are
taken as drawn from several languages, and expectation-maximisation estimates the proportions.
A set of languages is chosen by penalised likelihood: one language explains a text unless more
raise the likelihood by more than the penalty for their proportions.

A null text or one without a letter is ``und`` with score 0. Rows with a null language are not
learnt from. An empty table gives an empty result; without any labels every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from formcast.llm.counters import summed_tables
from formcast.llm.labelled import fold
from formcast.llm.text import Words, row_sums, slices
from formcast.sources.tables import read_table

UNKNOWN = "und"
TRIGRAM_BITS = 16
PENALTY = 2.0
_LETTER = regex.compile(r"\p{L}")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] = _FOLD[97:123]
_FOLD[np.r_[0:65, 91:97, 123:128]] = 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bin for the three bytes that begin at each place, with case and all but letters folded."""
    codes = np.concatenate([_FOLD[data], np.full(2, 32, np.uint32)])
    joined = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - TRIGRAM_BITS)


@dataclass
class LanguageModel:
    """Languages and, per trigram bin, the log of its share in each."""

    names: list[str]
    logs: np.ndarray

    def _words(self, column: pa.Array) -> tuple[Words, np.ndarray]:
        """The words of the texts, and how likely each is in each language (the best has 1)."""
        words = Words(column, letters=True)
        if not len(words.start):
            return words, np.zeros((0, len(self.names)))
        bins = _trigrams(words.data)
        inside = ~words.is_gap[words.data]
        logs = np.column_stack([np.add.reduceat(np.where(inside, log[bins], np.float32(0)), words.start)
                                for log in self.logs])
        return words, np.maximum(np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -30)), 1e-6)

    def identify(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the main language's index, its share of the words, and how many languages."""
        words, likely = self._words(column)
        single = np.column_stack([row_sums(np.log(x), words.word_at) for x in likely.T])
        best = single.argmax(axis=1)
        others = np.exp(single - single.max(axis=1, keepdims=True))
        share, count = 1 / others.sum(axis=1), np.ones(len(best), int)
        # Texts that one language explains almost wholly cannot gain from a second one.
        penalty = PENALTY * np.log(np.maximum(words.count, 2))
        mixed = np.flatnonzero((words.count > 1) & (single.max(axis=1) < -penalty))
        if len(mixed):
            some = np.isin(words.row, mixed)
            likely, sizes = likely[some], words.count[mixed]
            at = np.concatenate([[0], np.cumsum(sizes)])
            row = np.repeat(np.arange(len(mixed)), sizes)
            allowed = np.ones((len(mixed), len(self.names)), bool)
            top = single.max(axis=1)[mixed]
            for _ in range(len(self.names) - 1):
                parts = self._proportions(likely, row, at, allowed)
                size = allowed.sum(axis=1)
                value = (row_sums(np.log((likely * parts[row]).sum(axis=1)), at) - penalty[mixed] * (size - 1))
                wins = (value > top) & (size > 1)
                top = np.where(wins, value, top)
                best[mixed[wins]] = parts[wins].argmax(axis=1)
                share[mixed[wins]] = parts[wins].max(axis=1)
                count[mixed[wins]] = size[wins]
                allowed[np.arange(len(mixed)), np.where(allowed, parts, 2).argmin(axis=1)] = False
        return best, share, count

    @staticmethod
    def _proportions(likely, row, at, allowed, rounds: int = 8) -> np.ndarray:
        parts = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(rounds):
            blame = likely * parts[row]
            blame /= blame.sum(axis=1, keepdims=True)
            parts = np.column_stack([row_sums(x, at) for x in blame.T]) / np.diff(at)[:, None]
        return parts


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of all texts of ``docs`` by ``lang``."""
    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch):
                names = part.column("lang").dictionary_encode()
                words = Words(part.column("text"), letters=True)
                bins = _trigrams(words.data)
                which = np.repeat(names.indices.to_numpy(), np.diff(words.text_at))
                for k, name in enumerate(names.dictionary.to_pylist()):
                    some = bins[(which == k) & ~words.is_gap[words.data]]
                    seen[name] = seen.get(name, 0) + np.bincount(some, minlength=1 << TRIGRAM_BITS)
        return seen

    totals = summed_tables(docs.where("lang is not null and text is not null").select("text", "lang"), count)
    names = sorted(totals)
    counts = np.array([totals[name] for name in names], float).reshape(len(names), 1 << TRIGRAM_BITS)
    shares = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * counts.shape[1])
    return LanguageModel(names, np.log(shares).astype(np.float32))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the main language's share) and ``n_languages``."""
    def label(batches):
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                known = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
                if model.names:
                    best, share, count = model.identify(texts)
                else:
                    known[:] = False
                    best = share = count = np.zeros(part.num_rows, int)
                names = np.array([*model.names, UNKNOWN], object)[np.where(known, best, -1)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names, pa.string()), pa.array(np.where(known, share, 0), pa.float64()),
                     pa.array(np.where(known, count, 0).astype(np.int32))],
                    names=[*part.schema.names, "lang_pred", "score", "n_languages"])

    docs = docs.drop("lang_pred", "score", "n_languages")
    return docs.mapInArrow(label, docs.limit(0).withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0), "n_languages": F.lit(0)}).schema)


def in_one_language() -> Column:
    """Whether a labelled row has letters and a language that makes up half of its words."""
    return (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three of four folds of the labelled documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 4) != 2))
    return (with_language(docs.select("doc_id", "text", (fold("doc_id", 4) == 2).alias("held_out")), model)
            .drop("text"))
