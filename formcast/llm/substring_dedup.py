"""Removal of word sequences that occur more than once in a corpus, by level-wise doubling.

A window is ``length`` consecutive words. It can only repeat where its parts repeat, so the
search goes up in levels:

1. Short windows are counted at anchors: the places where a short window's hash is the least
   within some full window. Equal full windows have equal anchors, so a window whose least
   short window occurs at one anchor only does not repeat, and is settled.
2. Anchors that repeat are extended to twice their length. Where the extended window repeats
   too, so does every full window inside it; together these reach to the next anchor.
3. What neither level settles, the full windows at the edges of repeats, is counted singly,
   together with one copy of each extended window that repeats.

Each level is a count by hash that Spark reduces before it shuffles; only places that occur
once travel back to their document, so a passage with a million copies costs no task more
than another. The texts are shuffled once, by row.

Rows: null and empty texts have no words. Repeated rows repeat each other, so their windows
all go. A text shorter than a window stays whole. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.text import Words, slices, window_hashes
from formcast.sources.tables import read_table


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The least or greatest of each run of ``size`` values."""
    span = 1
    while span * 2 <= size:
        values, span = pick(values[:-span], values[span:]), span * 2
    rest = size - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


class _Windows:
    """Which windows of a slice of texts are settled, given the places known to occur once."""

    def __init__(self, part: pa.RecordBatch, length: int, short: int):
        self.part, self.length, self.short = part, length, short
        self.words = Words(part.column("text"))
        self.hashes = self.words.hashes()
        self.total = len(self.hashes)
        self.whole = self._inside(length)
        self.anchor = np.zeros(self.total, bool)
        if self.whole.any():
            self.width = length - short + 1
            self.values = window_hashes(self.hashes, short)
            self.least = np.where(self.whole[:self.total - length + 1],
                                  _sliding(self.values, self.width, np.minimum), np.uint64(0))
            edge = np.zeros(self.width - 1, np.uint64)
            most = _sliding(np.concatenate([edge, self.least, edge]), self.width, np.maximum)
            self.anchor[:len(self.values)] = self.values == most

    def _inside(self, size: int) -> np.ndarray:
        """Places where a window of ``size`` words begins and ends in one text."""
        out = np.zeros(self.total, bool)
        if self.total >= size:
            row = self.words.row
            out[:self.total - size + 1] = row[size - 1:] == row[:self.total - size + 1]
        return out

    def listed(self, column: str) -> np.ndarray:
        """The places in a list column of word positions, as a mask."""
        out = np.zeros(self.total, bool)
        places = self.part.column(column)
        counts = np.diff(places.offsets.to_numpy())
        counts[places.is_null().to_numpy(zero_copy_only=False)] = 0
        out[places.flatten().to_numpy() + np.repeat(self.words.word_at[:-1], counts)] = True
        return out

    def _reach(self, mask: np.ndarray, after: int) -> np.ndarray:
        """True places and the ``after`` places behind each."""
        step = np.zeros(self.total + after + 1, np.int64)
        step[:self.total] += mask
        step[after + 1:] -= mask
        return np.cumsum(step)[:self.total] > 0

    def _alone(self) -> np.ndarray:
        """Full windows whose least short window occurs once in the corpus."""
        out = np.zeros(self.total, bool)
        if self.whole.any():
            once = np.where(self.listed("once_short")[:len(self.values)], self.values, ~np.uint64(0))
            out[:len(self.least)] = _sliding(once, self.width, np.minimum) == self.least
        return out

    def rows(self, mask: np.ndarray, size: int) -> pa.RecordBatch:
        """Hash, row and position of the windows of ``size`` words that begin at true places."""
        at = np.flatnonzero(mask)
        row = self.words.row[at]
        values = window_hashes(self.hashes, size)[at] if len(at) else np.zeros(0, np.uint64)
        return pa.record_batch({
            "window": pa.array(values.view(np.int64)),
            "row_key": self.part.column("row_key").take(pa.array(row)),
            "place": pa.array((at - self.words.word_at[row]).astype(np.int32))})

    def repeated_anchors(self) -> np.ndarray:
        return self.anchor & ~self.listed("once_short") & self._inside(2 * self.short)

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Full windows inside the extended windows at ``anchors``."""
        return self._reach(anchors, 2 * self.short - self.length) & self.whole

    def sure(self) -> np.ndarray:
        return self.repeated(self.repeated_anchors() & ~self.listed("once_double"))

    def unsure(self) -> np.ndarray:
        return self.whole & ~self._alone() & ~self.sure()

    def kept(self) -> pa.RecordBatch:
        gone = self._reach(self.sure() | (self.unsure() & ~self.listed("once_full")), self.length - 1)
        starts, ends = self.words.start, self.words.ends()
        removed, digests = np.add.reduceat(np.append(gone, False), self.words.word_at[:-1]) \
            * (self.words.count > 0) if len(self.words.count) else np.zeros(0, int), []
        data = self.words.data.tobytes()
        for row, (first, last) in enumerate(zip(self.words.word_at[:-1], self.words.word_at[1:])):
            if removed[row]:
                at = first + np.flatnonzero(~gone[first:last])
                text = b" ".join([data[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
            else:
                text = b" ".join(data[self.words.text_at[row]:self.words.text_at[row + 1]].split())
            digests.append(text)
        return removed, digests


def _once(frame: DataFrame, length: int, short: int, choose, name: str) -> DataFrame:
    """Per row, the positions of the chosen windows that occur once (``once_<name>``).

    ``first_<name>`` has the positions of one copy of each window that occurs more often.
    """
    def emit(batches):
        for batch in batches:
            for part in slices(batch):
                found = _Windows(part, length, short)
                yield found.rows(*choose(found))

    return (frame.mapInArrow(emit, "window bigint, row_key bigint, place int")
            .groupBy("window").agg(F.count(F.lit(1)).alias("times"), F.min("row_key").alias("row_key"),
                                   F.min_by("place", "row_key").alias("place"))
            .where(F.lit(name == "double") | (F.col("times") == 1)).groupBy("row_key")
            .agg(F.collect_list(F.when(F.col("times") == 1, F.col("place"))).alias(f"once_{name}"),
                 F.collect_list(F.when(F.col("times") > 1, F.col("place"))).alias(f"first_{name}")))


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``length`` words that occurs more than once.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are kept. Adds ``n_words``,
    ``n_removed`` and ``kept_text``, the words left joined by one space, in place of columns of
    these names.
    """
    short = (2 * length + 3) // 3
    docs = docs.drop("n_words", "n_removed", "kept_text")
    # The other columns travel as one, so their names cannot clash with the search's own.
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text",
                       F.struct(*(c for c in docs.columns if c != "text")).alias("rest"))
    texts = rows.select("row_key", "text")
    once = _once(texts, length, short, lambda w: (w.anchor, short), "short").drop("first_short")
    # Every level reads all columns of the dealt rows, so that one shuffle of the texts serves them all.
    dealt = rows.repartition("row_key").join(once, "row_key", "left")
    once = _once(dealt, length, short,
                 lambda w: (w.repeated_anchors(), 2 * short), "double")
    dealt = dealt.join(once, "row_key", "left")
    once = _once(dealt, length, short,
                 lambda w: (w.unsure() | w.repeated(w.listed("first_double")), length),
                 "full").drop("first_full")
    dealt = dealt.join(once, "row_key", "left")

    def strip(batches):
        for batch in batches:
            for part in slices(batch):
                found = _Windows(part, length, short)
                removed, texts = found.kept()
                yield pa.RecordBatch.from_arrays(
                    [part.column("text"), part.column("rest"), pa.array(found.words.count.astype(np.int64)),
                     pa.array(removed.astype(np.int64)), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["text", "rest", "n_words", "n_removed", "kept_text"])

    schema = rows.select("text", "rest", F.lit(0).cast("bigint").alias("n_words"),
                         F.lit(0).cast("bigint").alias("n_removed"), F.lit("").alias("kept_text")).schema
    return dealt.mapInArrow(strip, schema).select(
        *(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns),
        "n_words", "n_removed", "kept_text")


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once 35-word sequences that occur again are removed."""
    kept = without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
