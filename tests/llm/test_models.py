"""Learnt operators: held-out accuracy, odd rows, and tables without rows or labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formcast.llm import language, mixing, quality, toxicity
from formcast.sources.tables import read_table

NO_LABELS = "doc_id bigint, quality int, toxic int"


def auc(rows) -> float:
    ranked = sorted((r.score, r.label) for r in rows)
    scores, labels = np.array([x[0] for x in ranked]), np.array([x[1] for x in ranked])
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(np.mean([(bad < x).mean() + (bad == x).mean() / 2 for x in good]))


@pytest.mark.parametrize("job, column, least", [(quality.document_quality, "quality", 0.85),
                                                (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_scores(spark, sf01, odd, job, column, least):
    scored = job(spark, sf01)
    assert scored.count() == read_table(spark, sf01, "documents").count()
    labels = read_table(spark, sf01, "labels").select("doc_id", F.col(column).alias("label"))
    assert auc(scored.where("held_out").join(labels, "doc_id").collect()) > least
    on_odd = job(spark, odd)
    assert on_odd.where("score between 0 and 1").count() == read_table(spark, odd, "documents").count()


def test_odd_rows_get_scores(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)] + [(None, 1), (21, None), (3, 1)],
                                   "doc_id bigint, label int")
    docs = odd_docs.drop("score")
    for docs, rows in ((docs, len(odd_rows)), (no_docs, 0)):
        for some in (labels, labels.limit(0)):
            good = quality.with_quality(docs, quality.fit_quality(docs, some))
            bad = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, some))
            assert [x.where("score between 0 and 1").count() for x in (good, bad)] == [rows, rows]


def test_lexicon_words_are_toxic_without_labels(spark, no_docs):
    model = toxicity.fit_toxicity(no_docs, spark.createDataFrame([], "doc_id bigint, label int"))
    insult, plain = model.score(pa.array(["you are an idiot and a moron", "you are a friend and a neighbour"]))
    assert insult > 0.3 > plain


def test_correlated_voters_share_their_weight():
    votes = np.zeros((400, 4), np.uint8)
    votes[:40] = [1, 1, 1, 0]
    votes[40:80, 3] = 1
    posterior = toxicity.label_posteriors(votes, 0.2)
    assert posterior[:80].min() > 0.5 > posterior[80:].max()


def test_languages_of_held_out_texts(spark, sf001, odd):
    labels = read_table(spark, sf001, "documents").select("doc_id", "lang")
    held_out = language.document_languages(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert language.document_languages(spark, odd).where("score between 0 and 1").count() \
        == read_table(spark, odd, "documents").count()


def test_mixed_and_odd_texts(spark, odd_docs, odd_rows, no_docs):
    """Two alphabets' worth of words made up for the test."""
    one, two = "kato mari tokami rimato", "zvelch brunst schwerg lunz"
    docs = spark.createDataFrame([(1, one * 9, "k"), (2, two * 9, "z"), (3, None, "k"), (4, "x", None)],
                                 "doc_id bigint, text string, lang string")
    model = language.fit_languages(docs)
    texts = pa.array([f"{one} " * 20, f"{two} " * 20, f"{one} " * 20 + f"{two} " * 10])
    best, share, count = model.identify(texts)
    assert ([model.names[k] for k in best], count.tolist()) == (["k", "z", "k"], [1, 1, 2])
    assert share[2] == pytest.approx(2 / 3, abs=0.05)

    rows = language.with_language(odd_docs, model).collect()
    assert len(rows) == len(odd_rows)
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert language.with_language(no_docs, language.fit_languages(no_docs)).count() == 0
    unlearnt = language.with_language(odd_docs, language.fit_languages(no_docs))
    assert unlearnt.where("lang_pred = 'und' and score = 0").count() == len(odd_rows)


def test_rates_bring_token_shares_to_the_targets(spark, sf001):
    rates = mixing.document_rates(spark, sf001)
    assert rates.count() == read_table(spark, sf001, "documents").count() and rates.where("rate < 0").count() == 0
    total = rates.agg(F.sum("tokens"), *(F.sum(F.col("rate") * F.col("tokens") * F.col(f"p_{d}"))
                                         for d in mixing.DOMAINS)).first()
    shares = np.array(total[1:]) / total[0]
    assert shares == pytest.approx(list(mixing.TARGETS.values()), abs=0.003)


def test_mixing_odd_rows(spark, odd_docs, odd_rows, no_docs):
    labels = spark.createDataFrame([(k, k % 2, int(k % 5 == 0)) for k in range(20)] + [(None, 1, 1), (2, None, None)],
                                   NO_LABELS)
    for docs, rows in ((odd_docs, len(odd_rows)), (no_docs, 0)):
        assert mixing.mixed(docs, labels).where("rate >= 0 and copies >= 0").count() == rows
        assert mixing.mixed(docs, labels.limit(0)).where("rate = 1").count() == rows
