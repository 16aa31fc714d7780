"""Near-duplicate classes against all pairs of sets compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

from formcast.llm import ngram_join
from formcast.llm.ngram_join import document_classes, near_duplicates
from formcast.session import shared_dir
from formcast.sources.tables import read_table
from tests.llm.conftest import prose

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def classes(rows):
    """Every row's id, set size and least id reached, by comparing every pair of rows."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    root[find(a)] = find(b)
    least = {}
    for k, (key, _) in enumerate(rows):
        if key is not None:
            least[find(k)] = min(key, least.get(find(k), key))
    return Counter((key, len(sets[k]), least.get(find(k)) if sets[k] else key) for k, (key, _) in enumerate(rows))


def found(frame):
    return Counter(tuple(r) for r in frame.select("doc_id", "n_shingles", "component_id").collect())


def test_odd_rows(odd_docs, odd_rows):
    assert found(near_duplicates(odd_docs)) == classes([r[:2] for r in odd_rows])


def test_chains_and_edges_of_the_threshold(spark):
    words = prose(1, 240).split()
    rows = [(k, " ".join(words[3 * k:3 * k + 60])) for k in range(60)]
    rows += [(100 + k, " ".join(words[k:k + 5 + k % 7])) for k in range(40)]
    rows += [(200 + k, " ".join([*words[:50], f"end{k}", *words[50:100]])) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert found(near_duplicates(docs)) == classes(rows)


def test_whole_table(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
        assert found(document_classes(spark, folder)) == classes(rows)


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0


def test_texts_without_an_id_still_link_others(spark):
    words = prose(2, 120).split()
    rows = [(key, " ".join(words[at:at + 100])) for key, at in ((7, 0), (None, 9), (5, 18))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert found(near_duplicates(docs)) == classes(rows)
    assert {r.component_id for r in near_duplicates(docs).collect()} == {5}


def test_compared_pairs_grow_with_a_group_and_not_with_its_square(spark, monkeypatch):
    compared = []

    def counted(frame, name, stored=ngram_join.stored):
        table = stored(frame, name)
        if name == "ngram-pairs":
            compared[-1] += table.count()
        return table

    monkeypatch.setattr(ngram_join, "stored", counted)
    words, draw = prose(3, 200).split(), random.Random(4)
    rows = []
    for key in range(800):
        copy = list(words)
        for at in draw.sample(range(200), draw.randint(1, 5)):
            copy[at] = f"edit{key}x{at}"
        rows.append((key, " ".join(copy)))
    for size in (200, 800):
        compared.append(0)
        docs = spark.createDataFrame(rows[:size], "doc_id bigint, text string")
        assert found(near_duplicates(docs)) == classes(rows[:size])
    assert compared[1] < 6 * compared[0]


def test_only_classes_and_links_stay_in_the_shared_folder(spark, odd_docs):
    folder = Path(shared_dir(spark).removeprefix("file:")) / "formcast"
    before = set(folder.glob("*/*"))
    near_duplicates(odd_docs).count()
    assert {path.parent.name for path in set(folder.glob("*/*")) - before} == {"ngram-classes", "links"}
