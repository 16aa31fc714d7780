"""Quality rules against the same figures taken word by word, and shared lines by host."""

from __future__ import annotations

import re
from collections import Counter

from formcast.llm.line_frequency import document_rules, judge_documents
from formcast.sources.tables import read_table
from tests.llm.conftest import DOCUMENTS, prose

FIGURES = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def figures(rows):
    out = Counter()
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        times = Counter(grams)
        again = {k + d for k, gram in enumerate(grams) if times[gram] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        out[key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)] += 1
    return out


def found(frame):
    return Counter(tuple(r) for r in frame.select(FIGURES).collect())


def test_odd_rows(odd_docs, odd_rows):
    assert found(judge_documents(odd_docs)) == figures([r[:2] for r in odd_rows])


def test_whole_table(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
        judged = document_rules(spark, folder)
        assert found(judged) == figures(rows)
        assert judged.where("kept and base_failed").count() == 0


def test_documents_made_of_shared_lines_are_rejected(spark):
    menu = prose(0, 120)
    rows = [(k, f"{menu.upper() if k % 2 else menu}\nnumber {k} of the list", "en", "shop", 1) for k in range(20)]
    rows += [(100 + k, f"{prose(k + 1, 200)}\n{menu.splitlines()[0]}", "en", "shop", 1) for k in range(20)]
    rows += [(200, menu, "en", "other", 1)]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, DOCUMENTS)).where("kept").collect()}
    assert kept == {*range(100, 120), 200}


def test_the_limit_does_not_grow_with_the_host(spark):
    menu = prose(0, 120)
    rows = [(k, f"{menu}\nnumber {k} of the list", "en", "large", 1) for k in range(12)]
    rows += [(100 + k, prose(k + 1, 60), "en", "large", 1) for k in range(388)]
    rows += [(1000 + k, prose(k + 1, 60), "en", f"small {k % 100}", 1) for k in range(800)]
    kept = {r.doc_id for r in judge_documents(spark.createDataFrame(rows, DOCUMENTS)).where("kept").collect()}
    assert kept == {*range(100, 488), *range(1000, 1800)}


def test_shared_lines_are_cut_out_of_the_texts(spark):
    texts = [f"Sign in  HERE\n\n{prose(k, 60)}\n  all rights reserved\n{prose(k + 50, 12)}\nsign in here" for k in range(12)]
    rows = [(k, text, "en", "a", 1) for k, text in enumerate(texts)]
    rows += [(50, texts[0], "en", "b", 1), (51, None, "en", "a", 1), (52, "sign in here", "en", "a", 1)]
    got = {r.doc_id: (r.text, r.n_removed) for r in judge_documents(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got == {k: (f"\n{prose(k, 60)}\n{prose(k + 50, 12)}", 9) for k in range(12)} | {
        50: (texts[0], 0), 51: (None, 0), 52: ("", 3)}


def test_no_rows(no_docs):
    assert judge_documents(no_docs).count() == 0
