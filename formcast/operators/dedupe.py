"""Keep one row per key.

Both helpers aggregate ``min``/``max`` of a struct whose leading fields are the
ordering, so the winner is chosen with map-side partial aggregation: a key
that holds a third of all rows is reduced on every mapper before the shuffle,
and no key is ever sorted in one task. The trailing fields of the struct break
ties deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    picked = df.groupBy(*keys).agg(agg(packed).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in (*order, *rest)]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` (then by the remaining columns)."""
    return _pick(df, keys, order, F.min)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the largest by ``order`` (then by the remaining columns)."""
    return _pick(df, keys, order, F.max)


# Column sets that jobs keep from the stored lines. Reading only these lets the
# Parquet scan skip the other columns and keeps the dedupe shuffle narrow.
TEAM_LINE_COLUMNS = ["league_id", "team_id", "game_date", "matchup", "wl", "pts"]
PLAYER_LINE_COLUMNS = ["league_id", "team_id", "game_date", "matchup", "minutes", "pts", "season"]
STATE_LINE_COLUMNS = ["league_id", "team_id", "game_date", "minutes", "pts", "fg_pct", "plus_minus"]
REPORT_LINE_COLUMNS = ["player_name", "league_id", "team_id", "game_date", "matchup", "wl", "pts"]


def clean_lines(box_lines: DataFrame, cluster_by: str | None = None,
                columns: list[str] | None = None) -> DataFrame:
    """Stored stat lines reduced to one per (player_id, game_id), the earliest
    loaded version winning; exact repeats collapse.

    ``columns`` keeps only those columns (with the keys and ``loaded_at``), in
    table order; versions loaded at the same instant are then ordered by the
    kept columns in table order. The dedupe aggregates partially on every
    mapper, so many copies of one key are reduced before they are shuffled.
    ``cluster_by`` then hash-partitions the deduplicated lines on one column,
    so stored copies and later joins or windows on it need no new shuffle.
    """
    if columns is not None:
        keep = {"player_id", "game_id", "loaded_at", *columns}
        box_lines = box_lines.select(*[c for c in box_lines.columns if c in keep])
    deduped = earliest_per_key(box_lines, ["player_id", "game_id"], ["loaded_at"])
    return deduped.repartition(cluster_by) if cluster_by else deduped


def current_forecasts(forecast_log: DataFrame) -> DataFrame:
    """The current published forecast per (player_id, game_id): latest run_date,
    then largest forecast_id."""
    return latest_per_key(forecast_log, ["player_id", "game_id"], ["run_date", "forecast_id"])


def current_calls(win_calls: DataFrame) -> DataFrame:
    """The current win call per (game_id, team_id): latest run_date, then largest call_id."""
    return latest_per_key(win_calls, ["game_id", "team_id"], ["run_date", "call_id"])
