"""Spelling variants against edits tried one by one."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from formcast.llm import spelling
from formcast.llm.spelling import letter_runs, spelling_variants


def edits(word, alphabet):
    parts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    return ({a + b[1:] for a, b in parts if b} | {a + c + b for a, b in parts for c in alphabet}
            | {a + c + b[1:] for a, b in parts if b for c in alphabet}) - {word}


def variants(words):
    n = {w: k for w, k in Counter(words).items() if w is not None and len(w) >= 7 and k >= 2}
    alphabet = sorted({c for w in n for c in w})
    out = {}
    for word in n:
        near = [w for w in edits(word, alphabet) if w in n]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        out[word] = (best if near and n[best] >= 10 * n[word] else None, len(near))

    def root(word):
        return root(out[word][0]) if out[word][0] else word

    return {(w, form, root(w), n[w], near, n.get(form)) for w, (form, near) in out.items()}


def made_up_words():
    """Clusters of variants with skewed counts, repeated letters, and lengths around the least."""
    pick, out = random.Random(4), []
    for _ in range(120):
        word = "".join(pick.choice("abé") for _ in range(pick.randrange(7, 12)))
        out += [word] * pick.choice([2, 3, 30, 400])
        for _ in range(12):
            variant = pick.choice(sorted(edits(word, "abéz")))
            out += [variant] * pick.choice([1, 2, 4, 40])
    long = "x" * 3000
    return out + [long] * 20 + [long + "y"] * 2 + [long[1:]] * 2 + [None] * 3 + ["", "short"] * 20 + ["𝒳yzzzzy", "yzzzzyy"] * 2


@pytest.mark.parametrize("block, task", [(1024, 1 << 18), (64, 300)])
def test_against_single_edits(spark, monkeypatch, block, task):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TASK_WORDS", task)
    words = made_up_words()
    frame = spark.createDataFrame([(w, 1, "f") for w in words], "word string, n int, form string")
    expected = variants(words)
    assert len(expected) > 500 and any(root != form for _, form, root, *_ in expected if form)
    got = [tuple(r) for r in spelling_variants(frame).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    rows = spark.createDataFrame([("Don't STOP Été×naïve, 漢字x\n",), (None,), ("",)], "text string")
    runs = [r[0] for r in rows.select(letter_runs(rows.text)).collect()]
    assert runs == [["don", "t", "stop", "Été×naïve", "x"], [], []]
    assert rows.select(letter_runs(rows.text, 4)).head()[0] == ["stop", "Été×naïve"]
