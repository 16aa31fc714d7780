"""Removal of repeated passages against a count of every window."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

from formcast.llm.substring_dedup import document_remainders, without_repeats
from formcast.sources.tables import read_table


def remainders(rows, length=35):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    starts = Counter(tuple(w[k:k + length]) for w in texts for k in range(len(w) - length + 1))
    out = Counter()
    for (key, _), words in zip(rows, texts):
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if starts[tuple(words[k:k + length])] > 1:
                gone[k:k + length] = [True] * length
        left = " ".join(w for w, g in zip(words, gone) if not g)
        out[key, len(words), sum(gone), hashlib.sha256(left.encode()).hexdigest()] += 1
    return out


def test_odd_rows(odd_docs, odd_rows):
    got = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest())
                  for r in without_repeats(odd_docs).collect())
    assert got == remainders([r[:2] for r in odd_rows])


def test_short_windows_repeat_inside_one_text(spark):
    rows = [(1, "a b c a b c a b c d e f"), (2, "d e f g h"), (3, "a a a a a a a"), (4, "g h")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for length in (4, 5, 6):
        got = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.kept_text.encode()).hexdigest())
                      for r in without_repeats(docs, length).collect())
        assert got == remainders(rows, length)


def test_whole_table(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
        assert Counter(tuple(r) for r in document_remainders(spark, folder).collect()) == remainders(rows)


def test_no_rows(no_docs):
    assert without_repeats(no_docs).count() == 0
