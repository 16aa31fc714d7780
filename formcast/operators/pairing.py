"""Pairing rows with the other side of the same game.

A game has two sides. The opponent's values are attached with a self join on
the game id alone plus an inequality on the side, so both inputs only need to
be hash-partitioned by the game id: a table already clustered that way joins
without another shuffle, and no pair of rows is formed across games.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_other_side(df: DataFrame, other: DataFrame, cols: Sequence[str], prefix: str = "opp_",
                      how: str = "left", game: str = "game_id", side: str = "team_id",
                      renames: dict[str, str] | None = None) -> DataFrame:
    """Add ``cols`` of the other side of the same ``game`` from ``other``.

    ``how="inner"`` keeps only rows whose game has another side (one-sided
    games vanish); ``how="left"`` keeps them with nulls. Output names are
    ``prefix + col`` unless ``renames`` gives one.
    """
    renames = renames or {}
    right = other.select(
        F.col(game).alias("_o_game"), F.col(side).alias("_o_side"),
        *[F.col(c).alias(renames.get(c, prefix + c)) for c in cols])
    cond = (F.col(game) == F.col("_o_game")) & (F.col(side) != F.col("_o_side"))
    return df.join(right, cond, how).drop("_o_game", "_o_side")
