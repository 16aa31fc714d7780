"""Trailing-window statistics over a keyed, dated panel.

Every feature looks only at rows strictly before the current one
(``ROWS BETWEEN k PRECEDING AND 1 PRECEDING``), so a value never sees its own
outcome. Windows count rows (games), not days. All frames of one key and order
share one sort and one Window operator in the physical plan.

``needs`` is the minimum number of non-null values in the frame; below it the
statistic is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def panel(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Rows of one key in time order; ``order`` should end with an id to break date ties."""
    return Window.partitionBy(*keys).orderBy(*order)


def previous(w: WindowSpec, k: int | None = None) -> WindowSpec:
    """The ``k`` rows before the current one; all earlier rows when ``k`` is None."""
    return w.rowsBetween(Window.unboundedPreceding if k is None else -k, -1)


def _at_least(stat: Column, c: Column, frame: WindowSpec, needs: int) -> Column:
    if needs <= 1:
        return stat
    return F.when(F.count(c).over(frame) >= needs, stat)


def position(w: WindowSpec) -> Column:
    """One-based position of the row within its key, counting the current row."""
    return F.row_number().over(w)


def lag(c: str, w: WindowSpec, k: int = 1) -> Column:
    return F.lag(F.col(c), k).over(w)


def days_since_previous(date: str, w: WindowSpec, default: int = 3) -> Column:
    """Days since the key's previous row; ``default`` for its first row; uncapped."""
    return F.coalesce(F.datediff(F.col(date), F.lag(F.col(date), 1).over(w)), F.lit(default))


def trailing_mean(c: str, w: WindowSpec, k: int | None = None, needs: int = 1) -> Column:
    frame = previous(w, k)
    return _at_least(F.avg(F.col(c)).over(frame), F.col(c), frame, needs)


def trailing_sum(c: str, w: WindowSpec, k: int | None = None, needs: int = 1) -> Column:
    frame = previous(w, k)
    return _at_least(F.sum(F.col(c)).over(frame), F.col(c), frame, needs)


def trailing_std(c: str, w: WindowSpec, k: int, needs: int = 2) -> Column:
    """Sample standard deviation (n - 1) of the previous ``k`` values."""
    frame = previous(w, k)
    return _at_least(F.stddev_samp(F.col(c)).over(frame), F.col(c), frame, max(needs, 2))


def trailing_iqr(c: str, w: WindowSpec, k: int = 10, needs: int = 4) -> Column:
    """75th minus 25th percentile (linear interpolation) of the previous ``k`` values."""
    frame = previous(w, k)
    x = F.col(c).cast("double")
    spread = F.percentile(x, 0.75).over(frame) - F.percentile(x, 0.25).over(frame)
    return _at_least(spread, F.col(c), frame, needs)


def shrunk_mean(c: str, w: WindowSpec, prior: Column, weight: float = 5.0) -> Column:
    """Mean of all earlier values shrunk toward ``prior`` as if ``weight`` extra
    rows held it: (sum + weight * prior) / (count + weight); null on the first row."""
    frame = previous(w, None)
    return (F.sum(F.col(c)).over(frame) + F.lit(weight) * prior) / (F.count(F.col(c)).over(frame) + F.lit(weight))


HALO = 10


def range_chunks(df: DataFrame, key: str, order: Sequence[str], chunks: int, halo: int = HALO):
    """Split each key's rows into ordered chunks for windows over a very large key.

    Rows are range-partitioned on (key, order), so one key's rows spread over
    consecutive chunks; the chunk assignment is stored once so it stays fixed.
    Returns ``(rows, totals)``: ``rows`` holds every row with ``_chunk`` and
    ``_halo = False`` plus, for each chunk, copies of the key's ``halo`` newest
    earlier rows with ``_halo = True``; ``totals`` has per (key, _chunk) the row
    count before the chunk (``_rows_before``). A window over (key, _chunk)
    then sees up to ``halo`` earlier rows, enough for frames reaching that far back.
    """
    from formcast.session import materialize

    ranged = materialize(df.repartitionByRange(chunks, key, *order)
                         .withColumn("_chunk", F.spark_partition_id()))
    newest_first = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    tail = ranged.withColumn("_from_end", F.row_number().over(newest_first)).filter(F.col("_from_end") <= halo)
    # A key's chunks are consecutive, so the next ``halo`` chunks are the only ones that can need these rows.
    shifted = tail.withColumn("_target", F.explode(F.sequence(F.col("_chunk") + 1, F.col("_chunk") + halo)))
    pick = Window.partitionBy(key, "_target").orderBy(*[F.col(c).desc() for c in order])
    halo_rows = (shifted.withColumn("_pick", F.row_number().over(pick)).filter(F.col("_pick") <= halo)
                 .drop("_chunk", "_from_end", "_pick").withColumnRenamed("_target", "_chunk")
                 .withColumn("_halo", F.lit(True)))
    rows = ranged.withColumn("_halo", F.lit(False)).unionByName(halo_rows.select(*ranged.columns, "_halo"))
    sizes = ranged.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = sizes.withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return rows, totals
