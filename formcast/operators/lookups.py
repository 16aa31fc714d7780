"""Membership and as-of lookups between a small table and a large one.

``absent_from`` finds keys of a small table (tonight's games, scheduled
games) that are missing from a large stored table without shuffling the large
table by key: the large side is first semi-joined against the small key set,
which the planner broadcasts at run time when it is small, and only the
matching keys travel on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def present_in(small: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct ``keys`` of ``small`` that also occur in ``large``."""
    keys = list(keys)
    wanted = small.select(*keys).distinct()
    return large.select(*keys).join(wanted, keys, "left_semi").distinct()


def absent_from(small: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``small`` whose ``keys`` do not occur in ``large``."""
    return small.join(present_in(small, large, keys), list(keys), "left_anti")


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` per key, chosen by partial aggregation."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*order, *rest)).alias("_r")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col("_r")[c].alias(c) for c in (*order, *rest)])
