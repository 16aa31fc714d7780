"""Words and word windows of whole texts, vectorised over Arrow batches.

A word is a run of bytes other than space and U+0009 to U+000D. Texts are worked on in
slices of a few megabytes (a longer text is one slice), so memory stays bounded however
many rows a batch holds. Hashes have 64 bits and are the same on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_GAPS = np.array([9, 10, 11, 12, 13, 32])
_ASCII_LETTERS = np.r_[65:91, 97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[_GAPS] = 0
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


_CODES = {fold: _byte_codes(fold) for fold in (False, True)}
_IS_GAP = np.isin(np.arange(256), _GAPS)
_NO_LETTER = ~np.isin(np.arange(256), np.r_[_ASCII_LETTERS, 128:256])
_NO_LETTER_OR_DIGIT = _NO_LETTER & ~np.isin(np.arange(256), np.r_[48:58])


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _rolling(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights for a polynomial hash and their inverses modulo 2**64."""
    base = 0xD1342543DE82EF95
    bits = max(16, int(len(values)).bit_length())
    return (_powers(base, bits)[:len(values)],
            _powers(pow(base, -1, 1 << 64), bits)[:len(values)])


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Whether each byte belongs to a character of a script that is written without spaces.

    By the first bytes in UTF-8: Chinese and Japanese with their punctuation and full-width
    forms, Thai, Lao, Burmese and Khmer.
    """
    after = np.append(data[1:], np.uint8(0))[:len(data)]
    first = (((data >= 0xE3) & (data <= 0xE9)) | (data == 0xEF) | (data == 0xF0)
             | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
             | ((data == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))))
    opens = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(first[opens], np.diff(np.append(opens, len(data))))


class Words:
    """The words of a slice of texts: byte offsets, row of each word, words per row.

    With ``letters`` a word is a run of letters and bytes outside ASCII instead. With ``terms``
    digits belong to words too, and each character of a script without spaces is a word.
    """

    def __init__(self, column: pa.Array, letters: bool = False, terms: bool = False):
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = (np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data
                     else np.zeros(0, np.uint8))
        self.text_at = at - at[0]
        self.is_gap = _NO_LETTER_OR_DIGIT if terms else _NO_LETTER if letters else _IS_GAP
        gap = self.is_gap[self.data]
        first = ~gap
        first[1:] &= gap[:-1]
        opens = self.text_at[:-1][np.diff(self.text_at) > 0]
        first[opens] = ~gap[opens]
        if terms and len(self.data):
            single, character = _unspaced(self.data), (self.data & 0xC0) != 0x80
            first |= ~gap & character & (single | np.append(False, single[:-1]))
        self.start = np.flatnonzero(first)
        self.word_at = np.searchsorted(self.start, self.text_at)
        self.count = np.diff(self.word_at)
        self.row = np.repeat(np.arange(len(column)), self.count)

    def ends(self) -> np.ndarray:
        """Byte offset behind each word."""
        gap = self.is_gap[self.data]
        last = ~gap
        last[:-1] &= gap[1:]
        closes = self.text_at[1:][np.diff(self.text_at) > 0] - 1
        last[closes] = ~gap[closes]
        return np.flatnonzero(last) + 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A hash of each word; ``fold_case`` treats A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, np.uint64)
        up, down = _rolling(self.data)
        codes = np.where(self.is_gap, np.uint64(0), _CODES[fold_case])
        return mix(np.add.reduceat(codes[self.data] * up, self.start) * down[self.start])

    def stems(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of at least ``size`` bytes, and a hash of their first ``size`` with case folded."""
        codes = np.where(self.is_gap, np.uint64(0), _CODES[True])
        data = np.append(self.data, np.zeros(size, np.uint8))
        behind = self.text_at[1:][self.row]
        word = np.flatnonzero(self.start + size <= behind)
        total = np.full(len(word), size, np.uint64)
        for k in range(size):
            code = codes[data[self.start[word] + k]]
            if k:
                there = code > 0
                word, total, code = word[there], total[there], code[there]
            total = total * np.uint64(0xD1342543DE82EF95) + code
        return word, mix(total)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes, in order; also across texts."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    up, down = _rolling(words)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up, dtype=np.uint64)])
    return mix((total[size:] - total[:-size]) * down[:len(words) - size + 1])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``SLICE_BYTES`` at most."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(at, at[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        yield batch.slice(begin, end - begin)
        begin = end


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A list column from flat values and the number of values in each row."""
    at = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(values))


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of the values of each row; ``at`` has where rows begin, and the end."""
    if not len(values):
        return np.zeros(len(at) - 1, np.int64)
    kind = np.int64 if values.dtype == bool else values.dtype
    return np.add.reduceat(np.append(values, values[:1]), at[:-1], dtype=kind) * (np.diff(at) > 0)
