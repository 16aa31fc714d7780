"""Benchmark decontamination: find training passages that contain test items.

The test items form an inverted index with BM25 weights. Every passage of every text is a query
against it. Weights are scaled so that an item scores 1 against itself, and postings lie in
blocks of items of like length that carry each term's greatest weight, so whole blocks are
skipped when their greatest weights cannot reach the threshold (block-max WAND). The commonest
terms of each item, up to ``COMMON_WEIGHT`` of its score, never open its block. Items
found are then verified: the passage must hold most word trigrams of the question and of the
answer, the last quarter of the item.

Items of fewer than ``MIN_WORDS`` words are too short for such shares: a text contains one if it
holds all its words in a row. Numbers are words, and so is each character of a script that is
written without spaces.

Up to ``SHARD_ITEMS`` test items are searched in one scan of the texts, a larger set in shards of
that size, so what executors hold is bounded: the index grows with the words of the items. Null texts and items without a word match nothing. Repeated items and rows are each
reported. Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from formcast.llm.text import Words, slices, window_hashes
from formcast.sources.tables import read_table

SHARD_ITEMS = 32_768
BLOCK_ITEMS = 4
MIN_WORDS = 8
K1, B = 1.2, 0.75
COMMON_WEIGHT = 0.35
SCORED_CELLS = 1 << 19  # passages times blocks looked at together


def _greatest(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The greatest value of each run of equal ``keys``."""
    return np.maximum.reduceat(values, np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))) if len(keys) else values


class ItemIndex:
    """BM25 postings of test items with block maxima, and the items' trigrams.

    ``short`` has the short items by number of words and by the hash of all their words.
    """

    def __init__(self, items: list[tuple[int, str]]):
        texts = pa.array([text for _, text in items], pa.string())
        words = Words(texts, terms=True)
        order = [k for k in np.argsort(words.count, kind="stable") if words.count[k] >= MIN_WORDS]
        hashes = words.hashes(fold_case=True)
        self.short: dict[int, dict[int, list[int]]] = {}
        for k in np.flatnonzero((words.count > 0) & (words.count < MIN_WORDS)):
            whole = window_hashes(hashes[words.word_at[k]:words.word_at[k + 1]], int(words.count[k]))
            self.short.setdefault(int(words.count[k]), {}).setdefault(int(whole[0]), []).append(items[k][0])
        self.ids = [items[k][0] for k in order]
        self.words = [hashes[words.word_at[k]:words.word_at[k + 1]] for k in order]
        self.trigrams = [window_hashes(w, 3) for w in self.words]
        sizes = np.array([len(w) for w in self.words], np.int64)
        self.step = int(sizes.max()) if len(sizes) else 1
        self.terms = np.unique(np.concatenate([*self.words, np.zeros(0, np.uint64)]))
        item = np.repeat(np.arange(len(sizes)), sizes)
        pair, times = np.unique(np.searchsorted(self.terms, np.concatenate([*self.words, np.zeros(0, np.uint64)]))
                                * max(1, len(sizes)) + item, return_counts=True)
        self.term, self.item = np.divmod(pair, max(1, len(sizes)))
        held = np.bincount(self.term, minlength=len(self.terms))
        rarity = np.log1p((len(sizes) - held + 0.5) / (held + 0.5))
        weight = rarity[self.term] * times * (K1 + 1) / (
            times + K1 * (1 - B + B * sizes[self.item] / max(1.0, sizes.mean() if len(sizes) else 1)))
        self.weight = weight / np.bincount(self.item, weight, minlength=len(sizes))[self.item]
        self.begin = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        self.blocks = len(sizes) // BLOCK_ITEMS + 1
        # Each posting carries the greatest weight of its term in its block.
        spot = self.term * self.blocks + self.item // BLOCK_ITEMS
        self.peak = _greatest(spot, self.weight)[np.cumsum(np.append(True, spot[1:] != spot[:-1]))[:len(spot)] - 1]
        common_first = np.lexsort((-held[self.term], self.item))
        reached = np.cumsum(self.weight[common_first]) - self.item[common_first]  # an item's weights add up to 1
        opens = np.ones(len(spot), bool)
        opens[common_first] = reached > COMMON_WEIGHT
        common = np.bincount(self.item[~opens], self.weight[~opens], len(sizes))
        self.slack = np.zeros(self.blocks)
        np.maximum.at(self.slack, np.arange(len(sizes)) // BLOCK_ITEMS, common)
        spot, weight = spot[opens], self.weight[opens]
        self.open_peak = _greatest(spot, weight)
        term, self.open_block = np.divmod(np.unique(spot), self.blocks)
        self.open_at = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def open_blocks(self, passage: np.ndarray, term: np.ndarray, passages: int, threshold: float) -> np.ndarray:
        """Blocks that may hold an item for each of ``passages``, from its (passage, term) pairs."""
        many = np.diff(self.open_at)[term]
        entry = np.arange(many.sum()) + np.repeat(self.open_at[term] - np.cumsum(many) + many, many)
        cell = np.repeat(passage, many) * self.blocks + self.open_block[entry]
        best = np.bincount(cell, self.open_peak[entry], passages * self.blocks)
        return best.reshape(passages, self.blocks) + self.slack >= threshold

    def search(self, terms: np.ndarray, blocks: np.ndarray, threshold: float) -> Iterator[tuple[int, float]]:
        """All items of ``blocks`` that score ``threshold`` or more against the query's terms."""
        lists = [[x[self.begin[t]:self.begin[t + 1]] for x in (self.item, self.weight, self.peak)] for t in terms]
        for block in blocks.tolist():
            low, high = block * BLOCK_ITEMS, (block + 1) * BLOCK_ITEMS
            cursors = []
            for items, weights, peaks in lists:
                at, end = np.searchsorted(items, (low, high))
                if at < end:
                    cursors.append([items[at:end].tolist(), weights[at:end].tolist(), 0, float(peaks[at])])
            while cursors:
                cursors.sort(key=lambda c: c[0][c[2]])
                bound, pivot = 0.0, None
                for c in cursors:
                    bound += c[3]
                    if bound >= threshold:
                        pivot = c[0][c[2]]
                        break
                if pivot is None:
                    break
                if cursors[0][0][cursors[0][2]] == pivot:
                    score = sum(c[1][c[2]] for c in cursors if c[0][c[2]] == pivot)
                    if score >= threshold:
                        yield pivot, score
                    pivot += 1
                for c in cursors:
                    while c[2] < len(c[0]) and c[0][c[2]] < pivot:
                        c[2] += 1
                cursors = [c for c in cursors if c[2] < len(c[0])]

    def overlaps(self, item: int, passage: np.ndarray) -> tuple[float, float]:
        """Share of the question's and of the answer's trigrams that the passage holds."""
        found = np.isin(self.trigrams[item], window_hashes(passage, 3))
        cut = len(found) * 3 // 4
        return float(found[:cut].mean()), float(found[cut:].mean())


def _short_items(words: Words, hashes: np.ndarray, index: ItemIndex) -> Iterator[tuple]:
    """Rows that hold all words of a short item in a row."""
    for size, items in index.short.items():
        windows = window_hashes(hashes, size)
        at = np.flatnonzero(np.isin(windows, np.array(list(items), np.uint64)))
        at = at[words.row[at] == words.row[at + size - 1]]
        for row, whole in set(zip(words.row[at].tolist(), windows[at].tolist())):
            for item in items[whole]:
                yield row, item, 1.0, 1.0, 1.0


def _passages(part: pa.RecordBatch, index: ItemIndex, threshold: float, overlap: float) -> Iterator[tuple]:
    words = Words(part.column("text"), terms=True)
    hashes = words.hashes(fold_case=True)
    yield from _short_items(words, hashes, index)
    if not len(hashes) or not len(index.terms):
        return
    # A passage begins every ``step`` words and is twice as long, so each item fits into one.
    passages = words.count // index.step + 1
    first = np.concatenate([[0], np.cumsum(passages)])
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[term] == hashes
    hit = np.flatnonzero(known & (np.diff(index.open_at)[term] > 0))
    place = (hit - words.word_at[words.row[hit]]) // index.step
    own = first[words.row[hit]] + place
    key = np.concatenate([own * len(index.terms) + term[hit],
                          (own * len(index.terms) + term[hit] - len(index.terms))[place > 0]])
    passage, telling = np.divmod(np.unique(key), len(index.terms))
    together = SCORED_CELLS // index.blocks + 1
    for begin in range(0, int(first[-1]), together):
        some = slice(*np.searchsorted(passage, (begin, begin + together)))
        if some.start == some.stop:
            continue
        open_blocks = index.open_blocks(passage[some] - begin, telling[some], together, threshold)
        for k in np.flatnonzero(open_blocks.any(axis=1)):
            number = begin + k
            row = np.searchsorted(first, number, side="right") - 1
            at = words.word_at[row] + (number - first[row]) * index.step
            end = min(at + 2 * index.step, words.word_at[row + 1])
            inside = hashes[at:end]
            terms = np.unique(term[at:end][known[at:end]])
            for item, score in index.search(terms, np.flatnonzero(open_blocks[k]), threshold):
                question, answer = index.overlaps(item, inside)
                if question >= overlap and answer >= overlap:
                    yield int(row), index.ids[item], score, question, answer


def contaminated(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5) -> DataFrame:
    """One row for each text of ``docs`` and test item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. ``score`` is the
    best BM25 score of a passage, 1 for the item itself. Returns ``doc_id``, ``item_id``, ``score``,
    ``question_overlap`` and ``answer_overlap``.
    """
    kind = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double"

    def shard(number: int, shards: int) -> DataFrame:
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == number)
        index = ItemIndex([(r.item_id, r.text) for r in some.select("item_id", "text").collect()])

        def scan(batches):
            for batch in batches:
                for part in slices(batch):
                    found: dict[tuple, tuple] = {}
                    for row, item, *values in _passages(part, index, threshold, overlap):
                        found[row, item] = max(found.get((row, item), (0.0,)), tuple(values))
                    if found:
                        ids = part.column("doc_id").take(pa.array([row for row, _ in found]))
                        columns = [pa.array(x) for x in zip(*found.values())]
                        yield pa.RecordBatch.from_arrays(
                            [ids, pa.array([item for _, item in found], pa.int64()), *columns],
                            names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return docs.select("doc_id", "text").mapInArrow(scan, kind)

    shards = -(-items.count() // SHARD_ITEMS) or 1
    out = shard(0, shards)
    for number in range(1, shards):
        out = out.unionByName(shard(number, shards))
    return out


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark table."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
