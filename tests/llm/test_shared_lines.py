"""Shared lines against a dictionary of all lines, and the perfect hash by itself."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np

from formcast.llm import shared_lines
from formcast.llm.shared_lines import PerfectHash, document_lines, without_shared_lines
from formcast.sources.tables import read_table
from tests.llm.conftest import DOCUMENTS, prose


def key(line):
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]", lambda m: m[0].lower(), line)


def remainders(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for line in {key(x) for x in (text or "").split("\n")}:
            holders[line].append(-1 if doc_id is None else doc_id)
    out = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5
                or max(holders[key(x)]) == (-1 if doc_id is None else doc_id)]
        out[doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()] += 1
    return out


def found(frame):
    from pyspark.sql import functions as F

    return Counter(tuple(r) for r in frame.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect())


def test_each_key_has_its_own_place():
    pick = np.random.default_rng(3)
    first, second = (pick.integers(0, 1 << 63, 10_000, np.uint64) for _ in range(2))
    first[5000:6000] = first[0]
    index = PerfectHash.over(first, second)
    assert sorted(index.places(first, second)) == list(range(10_000))
    assert PerfectHash.over(first[:0], second[:0]).places(first[:3], second[:3]).tolist() == [0, 0, 0]


def test_odd_rows(odd_docs, odd_rows):
    assert found(without_shared_lines(odd_docs)) == remainders([r[:2] for r in odd_rows])


def test_shared_lines_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(shared_lines, "SHARD_LINES", 4)
    monkeypatch.setattr(shared_lines, "PROBES", 50)
    menu = "Sign in to read more of what our authors write"
    long = [prose(k, 6) + " ÄÖÜ and forty more letters of this line" for k in range(12)]
    rows = [(k, f"{'  ' * (k % 3)}{menu.upper() if k % 2 else menu}\t\n{long[k % 12]}\nshort\n\n{prose(k, 30)}\n{menu}",
             None, None, 1) for k in range(300)]
    rows += [(None, menu, None, None, 1), (299, menu, None, None, 1), (None, "é" * 39, None, None, 1)]
    rows += [(None, "é" * 40, None, None, 1)] * 5
    expected = remainders([r[:2] for r in rows])
    assert sum(dropped * times for (_, _, dropped, _), times in expected.items()) > 800
    assert found(without_shared_lines(spark.createDataFrame(rows, DOCUMENTS))) == expected


def test_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
        assert Counter(tuple(r) for r in document_lines(spark, folder).collect()) == remainders(rows)


def test_no_rows(no_docs):
    assert without_shared_lines(no_docs).count() == 0
