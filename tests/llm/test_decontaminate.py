"""Test items planted in made-up texts, and the search against scoring every item."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from formcast.llm.decontaminate import ItemIndex, _passages, contaminated, contaminated_documents
from formcast.sources.tables import read_table
from tests.llm.conftest import prose

ITEMS = "item_id bigint, text string"
TEXTS = "doc_id bigint, text string"


def test_planted_items_are_found_and_others_not(spark):
    items = [(k, prose(1000 + k, 20 + k)) for k in range(30)] + [(90, "too short"), (91, None), (92, "")]
    words = [text.split() for _, text in items[:30]]
    docs = [(k, f"{prose(k, 3000 if k % 7 == 0 else 80)} {items[k][1].upper()}, {prose(k + 500, 70)}") for k in range(30)]
    docs += [(100 + k, prose(k, 200)) for k in range(30)]
    # The question alone, and single words of an item in another order.
    docs += [(200, " ".join(words[5][:12])), (201, " ".join(sorted(words[6]))), (202, None), (203, "")]
    got = contaminated(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, ITEMS))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(k, k) for k in range(30)]


def test_short_items_are_found_word_for_word(spark):
    # Questions made up for the test.
    items = [(1, "What is 12 plus 30? 42"), (2, "水的化学式是什么？"), (3, "日本で一番高い山は何ですか。富士山"), (4, "Capital of Peru: Lima"),
             (5, "7 + 5 = 12"), (6, "?!"), (7, None), (8, "1 2 3 4 5 6 7 8 9 10")]
    docs = [(k, f"{prose(k, 60)} {text} {prose(k + 50, 60)}") for k, text in items[:5] + items[7:]]
    docs += [(20, "问：水的化学式是什么？答：H2O"), (21, "What is 12 plus 31? 42"), (22, "capital of\nPERU, lima"), (23, "capital of"),
             (24, "Peru: Lima"), (25, "17 + 5 = 12"), (26, "水的化学"), (27, None), (28, "?!")]
    got = contaminated(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, ITEMS))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (8, 8), (20, 2), (22, 4)]


def test_search_finds_every_item_above_the_threshold():
    items = [(k, prose(k, 10 + k % 30, vocabulary=60)) for k in range(80)]
    index = ItemIndex(items)
    for k in range(40):
        terms = np.unique(np.searchsorted(index.terms, np.concatenate([index.words[k], index.words[-k]])))
        scores = np.bincount(index.item, index.weight * np.isin(index.term, terms), minlength=len(index.ids))
        found = dict(index.search(terms, np.arange(index.blocks), 0.6))
        assert set(found) == set(np.flatnonzero(scores >= 0.6).tolist())
        # Blocks that stay shut hold none of them.
        opened = index.open_blocks(np.zeros(len(terms), int), terms, 1, 0.6)[0]
        assert dict(index.search(terms, np.flatnonzero(opened), 0.6)) == found


def test_memory_stays_small_with_many_items():
    items = [(k, prose(k, 30, vocabulary=14_000)) for k in range(4096)]
    texts = [prose(9000 + k, 400, vocabulary=14_000) + "\n" + items[k * 7][1] for k in range(500)]
    tracemalloc.start()
    found = {(row, item) for row, item, *_ in _passages(pa.record_batch({"text": texts}), ItemIndex(items), 0.6, 0.5)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {(k, k * 7) for k in range(500)}
    assert peak < 300e6


def test_tables_and_no_rows(spark, sf001, odd, no_docs):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
        items = read_table(spark, folder, "benchmark").collect()
        whole = {(d, i.item_id) for d, text in texts.items() for i in items if text and i.text and i.text in text
                 and len(i.text.split()) >= 8}
        assert whole <= {(r.doc_id, r.item_id) for r in contaminated_documents(spark, folder).collect()}
    items = spark.createDataFrame([(1, prose(1, 30))], ITEMS)
    assert contaminated(no_docs, items).count() == 0
    assert contaminated(read_table(spark, sf001, "documents"), items.limit(0)).count() == 0
