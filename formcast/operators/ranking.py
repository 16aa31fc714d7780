"""Ranking within groups and across a whole table, without one-task sorts.

* ``top_k`` keeps the first k rows per group; Spark plans ``row_number() <= k``
  as a WindowGroupLimit that trims each group on the map side before the
  shuffle, so a group holding a third of the table still ships only k rows.
* ``kth_smallest`` finds an exact order statistic per group in two passes:
  counts per (group, value bin) with partial aggregation, running counts over
  the bins (bounded by the bin count, not by the data), then exact selection
  among the distinct values of the one bin that holds the answer.
* ``position_cut`` splits a table at a global row position (the first
  ``floor(f * n)`` rows in key order) from per-key counts, using quantile
  bins of the key instead of a window over the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (row_number, so ties need a final id)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def ceil_fraction(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) in exact integer arithmetic (no floating error at the boundary)."""
    f = Fraction(fraction).limit_denominator(10_000)
    return F.floor((n * f.numerator + (f.denominator - 1)) / f.denominator).cast("long")


def floor_fraction(n: Column, fraction: float) -> Column:
    """floor(fraction * n) in exact integer arithmetic."""
    f = Fraction(fraction).limit_denominator(10_000)
    return F.floor((n * f.numerator) / f.denominator).cast("long")


def kth_smallest(values: DataFrame, group: Sequence[str], value: str, ks: DataFrame,
                 lo: float, hi: float, resolution: float = 1e-4) -> DataFrame:
    """The ``k``-th smallest ``value`` per group (1-based), for values within [lo, hi].

    ``ks`` has the group columns and ``k``. Values are bucketed into bins of
    width ``resolution``; only the bin holding the answer is examined value by
    value. Returns the group columns and ``kth``.
    """
    group = list(group)
    nbins = int(math.ceil((hi - lo) / resolution)) + 1
    binned = values.select(*group, F.col(value).alias("_v")).withColumn(
        "_bin", F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(resolution)), F.lit(nbins - 1)).cast("int"))
    counts = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*group).orderBy("_bin") if group else Window.orderBy("_bin")
    running = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    target = (running.join(ks, group) if group else running.crossJoin(F.broadcast(ks)))
    target = target.filter((F.col("_cum") - F.col("_c") < F.col("k")) & (F.col("k") <= F.col("_cum"))) \
        .select(*group, "_bin", (F.col("k") - (F.col("_cum") - F.col("_c"))).alias("_k"))
    inside = binned.join(target, [*group, "_bin"]).groupBy(*group, "_v", "_k").agg(F.count(F.lit(1)).alias("_c"))
    w2 = Window.partitionBy(*group).orderBy("_v") if group else Window.orderBy("_v")
    inside = inside.withColumn("_cum", F.sum("_c").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return inside.filter((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))) \
        .select(*group, F.col("_v").alias("kth"))


def position_cut(counts: DataFrame, key: str, fraction: float, bins: int = 1000) -> DataFrame:
    """Where a table sorted by ``key`` (then by position within the key) is cut
    after its first ``floor(fraction * n)`` rows.

    ``counts`` has one row per key with ``rows``. Returns one row:
    ``cut_key`` (the key holding the first row after the cut) and
    ``cut_rows`` (how many of that key's rows fall before the cut). Keys below
    ``cut_key`` are entirely before the cut, keys above entirely after.
    """
    edges = counts.agg(F.percentile_approx(F.col(key), [i / bins for i in range(1, bins)], 10 * bins)
                       .alias("_edges"))
    binned = counts.crossJoin(F.broadcast(edges)).withColumn(
        "_bin", F.size(F.filter(F.col("_edges"), lambda e: e < F.col(key)))).drop("_edges")
    per_bin = binned.groupBy("_bin").agg(F.sum("rows").alias("_n"))
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    per_bin = per_bin.withColumn("_cum", F.sum("_n").over(w))
    need = counts.agg(floor_fraction(F.sum("rows"), fraction).alias("_t"))
    # The bin holding row number _t + 1 (the first row after the cut).
    target = per_bin.crossJoin(F.broadcast(need)).filter(
        (F.col("_cum") - F.col("_n") <= F.col("_t")) & (F.col("_t") < F.col("_cum"))) \
        .select("_bin", (F.col("_t") - (F.col("_cum") - F.col("_n"))).alias("_left"))
    inside = binned.join(F.broadcast(target), "_bin")
    w2 = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("_cum", F.sum("rows").over(w2))
    return inside.filter((F.col("_cum") - F.col("rows") <= F.col("_left")) & (F.col("_left") < F.col("_cum"))) \
        .select(F.col(key).alias("cut_key"), (F.col("_left") - (F.col("_cum") - F.col("rows"))).alias("cut_rows"))
