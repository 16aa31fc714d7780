"""Every stage of the corpus pipeline on the tables, and on tables without rows."""

from __future__ import annotations

import corpus_pipeline
from formcast.sources.tables import Tables, read_table
from tests.llm.conftest import DOCUMENTS, prose


def test_stages_keep_columns_and_drop_rows(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = read_table(spark, folder, "documents")
        out = corpus_pipeline.run(spark, folder)
        assert out.columns == [*docs.columns, "rate", "copies"]
        assert docs.count() / 3 < out.count() < docs.count()
        assert out.count() == out.select("doc_id").distinct().count()


def test_stages_without_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0


def test_near_duplicates_are_chosen_by_text_and_not_by_id(spark):
    one, two, three = (prose(k, 200) for k in range(3))
    rows = [(None, one), (None, two), (None, two), (7, three), (7, prose(9, 200)), (5, three + " end"), (4, prose(8, 200)),
            (4, prose(8, 200)), (None, prose(8, 200) + " end"), (8, None), (None, "")]
    docs = spark.createDataFrame([(k, t, "en", None, 1) for k, t in rows], DOCUMENTS)
    kept = corpus_pipeline.join_near_duplicates(spark, docs, "").collect()
    expected = [(None, one), (None, two), (5, three + " end"), (7, prose(9, 200)), (4, prose(8, 200)), (8, None), (None, "")]
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept))) == sorted(map(repr, expected))


def test_short_benchmark_items_drop_nothing(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "42"), (3, "What is 12 plus 30? 42"), (4, prose(3, 30)), (5, None), (6, "")],
                                  "item_id bigint, text string")
    rows = [(None, "Yes, there were 42 of them in the end."), (1, prose(1, 50)), (None, prose(5, 40) + " " + prose(3, 30)),
            (1, "Then they asked: what is 12 plus 30? 42, she said."), (1, "Yes"), (None, None)]
    docs = spark.createDataFrame([(k, t, "en", None, 1) for k, t in rows], DOCUMENTS)
    kept = corpus_pipeline.remove_benchmark_items(spark, docs, Tables("", {"benchmark": items})).collect()
    assert sorted(map(repr, ((r.doc_id, r.text) for r in kept))) == sorted(map(repr, [rows[k] for k in (0, 1, 4, 5)]))


def test_mix_keeps_every_document_with_a_weight(spark, sf001):
    docs = read_table(spark, sf001, "documents").where("text is not null")
    odd = spark.createDataFrame([(None, prose(1, 80), "en", None, 1), (None, prose(2, 80), "en", None, 1), (1, prose(3, 80), "en", None, 1)],
                                DOCUMENTS)
    out = corpus_pipeline.mix_to_targets(spark, docs.unionByName(odd), sf001)
    assert out.where("rate <= 0").count() == 0 and out.where("copies = 0").count() > 0
    assert out.count() == out.select("doc_id", "text").distinct().count()
    assert out.where("doc_id is null").count() == 2
