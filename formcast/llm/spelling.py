"""Grouping of spelling variants: rare words that are one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. An edit
spoils only one half of a word, so near words have the first or the last half of the shorter one
in common. Words are dealt to tasks by these halves. There, a bit-sliced index of a block of words
holds, for each position and letter, the bitset of the words with that letter there. A word is
compared with the whole block at once: going through its letters, a few bitset operations keep the
words reached without an error and, with positions shifted by -1, 0 and 1, those reached with one.

Words are compared by code points. Null words are ignored. A long word costs time in proportion to its
length. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from formcast.llm.store import stored

BLOCK = 1024
TASK_WORDS = 1 << 18
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, least: int = 1) -> Column:
    """The maximal runs of ``least`` or more Latin letters of a text, with A-Z as a-z."""
    runs = F.regexp_extract_all(text, F.lit("[A-Za-zÀ-ÿ]{%d,}" % least), F.lit(0))
    return F.transform(F.coalesce(runs, F.array().cast("array<string>")),
                       lambda run: F.translate(run, CAPITALS, CAPITALS.lower()))


class Letters:
    """For each position and letter, the bitset of a block's words with that letter there."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.alphabet = np.unique(codes)
        self.places = np.searchsorted(self.alphabet, codes)
        self.lengths = lengths
        self.padded = -(-len(codes) // 64) * 64

    def bits(self, chosen: np.ndarray) -> np.ndarray:
        """Rows of flags over the block's words as rows of 64-bit words."""
        out = np.zeros((len(chosen), self.padded), bool)
        out[:, :chosen.shape[1]] = chosen
        return np.packbits(out, axis=1, bitorder="little").view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """The bitsets of all letters at one position, and an empty one for other letters."""
        if not 0 <= position < self.places.shape[1]:
            return np.zeros((len(self.alphabet) + 1, self.padded // 64), np.uint64)
        return self.bits(self.places[:, position] == np.arange(len(self.alphabet) + 1)[:, None])

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The letters' numbers; letters that the block lacks get the number of the empty bitset."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at, len(self.alphabet))


def near_words(block: Letters, codes: np.ndarray, lengths: np.ndarray, short: int, head: bool) -> np.ndarray:
    """For each query word, the bitset of the block's words that are one edit away.

    All words have ``short`` or ``short + 1`` letters; pairs of two longer ones are left out. With
    ``head`` the pairs have the same first ``short // 2`` letters, otherwise other ones.
    """
    letters, half = block.find(codes), short // 2
    same = block.bits(np.ones((1, len(block.lengths)), bool)).repeat(len(codes), axis=0)
    replaced, longer, shorter = (np.zeros_like(same) for _ in range(3))
    before, here, after = block.at(-1), block.at(0), block.at(1)
    at_half = same
    for k in range(short):
        letter = letters[:, k]
        match = here[letter]
        shorter = (shorter & before[letter]) | same
        longer = (longer | same) & after[letter]
        replaced = (replaced & match) | (same & ~match)
        same = same & match
        before, here, after = here, after, block.at(k + 2)
        if k + 1 == half:
            at_half = same
    shorter = (shorter & before[letters[:, short]]) | same
    is_short, is_long = block.bits(np.stack([block.lengths == short, block.lengths == short + 1]))
    near = np.where((lengths == short)[:, None], (replaced & is_short) | ((longer | same) & is_long), shorter & is_short)
    return near & (at_half if head else ~at_half)


def _best_near(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Rows with near words, how many these are, and the row of the best one."""
    frame = table.select(["short", "head", "part", "word", "n"]).to_pandas()
    frame = frame[frame.duplicated(["short", "head", "part"], keep=False)]
    frame = frame.sort_values(["short", "head", "part", "n", "word"], ascending=[True, True, True, False, True])
    for (short, head), rows in frame.groupby(["short", "head"]):
        group = rows.groupby("part", sort=False).ngroup().to_numpy()
        ends = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        begin = 0
        while begin < len(rows):
            end = max(ends[np.searchsorted(ends, begin, side="right")],
                      ends[np.searchsorted(ends, begin + BLOCK, side="right") - 1])
            yield from _block_near(rows.iloc[begin:end], int(short), bool(head))
            begin = end


def _block_near(rows, short: int, head: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare the words of a block; one larger than ``BLOCK`` has a single part and is cut into tiles."""
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    codes = np.array(rows.word.to_list(), f"U{short + 1}").view(np.uint32).reshape(len(rows), short + 1)
    lengths = short + (codes[:, short] > 0)
    count, best = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
    for at in range(0, len(rows), BLOCK):
        block = Letters(codes[at:at + BLOCK], lengths[at:at + BLOCK])
        for of in range(0, len(rows), BLOCK):
            part = slice(of, of + BLOCK)
            near = near_words(block, codes[part], lengths[part], short, head)
            count[part] += np.bitwise_count(near).sum(axis=1, dtype=np.int64)
            # Words stand by falling count, so the first bit is the best near word.
            cell = np.argmax(near > 0, axis=1)
            bits = near[np.arange(len(near)), cell]
            first = at + 64 * cell + np.bitwise_count((bits & -bits) - np.uint64(1))
            best[part] = np.where((best[part] < 0) & (bits > 0), first, best[part])
    found = np.flatnonzero(count)
    words, n = rows.word.to_numpy(), rows.n.to_numpy()
    yield words[found], count[found], words[best[found]], n[best[found]]


def _near(table: pa.Table) -> pa.Table:
    parts = [pa.table(dict(zip(["word", "n_near", "near", "near_n"], map(pa.array, part)))) for part in _best_near(table)]
    empty = pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                      "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    return pa.concat_tables([empty, *(p.cast(empty.schema) for p in parts)])


def _halves(word: Column, length: Column) -> Column:
    """The halves under which a word can meet its near words of the same length, of one more and one less."""
    def half(less: int, head: bool) -> Column:
        short = length - less
        first = F.floor(short / 2).cast("int")
        part = F.substring(word, F.lit(1), first) if head else F.right(word, short - first)
        return F.struct(short.alias("short"), F.lit(head).alias("head"), part.alias("part"))

    return F.array(*[half(less, head) for less in (0, 1) for head in (True, False)])


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to its form and so on; returns ``word`` and the last one as ``root``.

    Each round doubles the distance covered. Forms must not go in circles.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(further, "root", "left_semi").head(1):
            return reached
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                         "word-roots")


def spelling_variants(words: DataFrame, least_chars: int = 7, least_times: int = 2, ratio: int = 10) -> DataFrame:
    """Find the usual form of each distinct ``word`` of a table with one row for each occurrence.

    Takes words of ``least_chars`` or more that occur ``least_times`` or more. ``n_near`` counts the
    near words; the most frequent one (ties: the first in order) is the ``form`` if it occurs at
    least ``ratio`` times as often. ``root`` is the last form that forms lead to, or the word.
    """
    if least_chars < 2 or ratio < 2:
        raise ValueError("words need two characters, and forms must occur more often than their variants")
    length = F.char_length("word")
    counted = stored(words.where(length >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least_times), "word-counts")
    tasks = 1 + 4 * counted.count() // TASK_WORDS
    halves = counted.select("word", "n", F.inline(_halves(F.col("word"), length)))
    near = (halves.groupBy(F.pmod(F.xxhash64("short", "head", "part"), F.lit(tasks)).alias("task"))
            .applyInArrow(_near, "word string, n_near bigint, near string, near_n bigint"))
    none = counted.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("string").alias("near"),
                          F.lit(None).cast("bigint").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near")))
    joined = none.unionByName(near, allowMissingColumns=True).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.col1") >= ratio * F.col("n")
    found = stored(joined.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"),
                                 F.when(is_form, -F.col("best.col1")).alias("form_n")), "word-forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
