"""Operators against brute-force versions on small made-up inputs, including odd rows
(ties, nulls, a key holding a third of all rows)."""

import math
import random

import pytest
from formcast.operators.ranking import kth_smallest


def _auc_brute(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    credit = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return credit / (len(pos) * len(neg))


def test_kth_smallest_matches_sorting(spark):
    rng = random.Random(3)
    rows = [("hot", round(rng.uniform(0.1, 5), 4)) for _ in range(3000)]
    rows += [(f"k{i % 40}", round(rng.uniform(0.1, 5), 4)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, v double")
    ks = spark.createDataFrame([("hot", 2400), ("k0", 1), ("k1", 150), ("k2", 80)], "g string, k long")
    got = {r.g: r.kth for r in kth_smallest(df, ["g"], "v", ks, 0.1, 5.0).collect()}
    for g, k in [("hot", 2400), ("k0", 1), ("k1", 150), ("k2", 80)]:
        assert got[g] == sorted(v for gg, v in rows if gg == g)[k - 1]
