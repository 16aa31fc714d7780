"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen. Untrusted text goes through ``try_cast`` so one bad value never
fails a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team-code aliases used by the fallback scoreboard feed, and the canonical
# codes they stand for.
CODE_ALIASES = {
    "SA": "SAS",
    "NO": "NOP",
    "NY": "NYK",
    "GS": "GSW",
    "PHO": "PHX",
    "UTAH": "UTA",
    "WSH": "WAS",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(c: str | Column) -> Column:
    """Whole minutes of an ISO-like duration: the digits after the first two
    characters up to the first ``M`` (``PT25M39.99S`` is 25); anything else is 0."""
    digits = F.regexp_extract(col(c), r"^..([0-9]+)M", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def number_or_zero(c: str | Column, dtype: str = "int") -> Column:
    """A numeric string cast to ``dtype``; missing, null, empty or junk text gives 0."""
    return F.coalesce(F.trim(col(c)).try_cast(dtype), F.lit(0).cast(dtype))


def int_or_null(c: str | Column) -> Column:
    return F.trim(col(c)).try_cast("int")


def result_flag(own: str | Column, other: str | Column) -> Column:
    """'W' or 'L' comparing two scores; null when equal or either is null."""
    own, other = col(own), col(other)
    return F.when(own > other, F.lit("W")).when(own < other, F.lit("L"))


def matchup_label(team: str | Column, opponent: str | Column, is_home: Column) -> Column:
    """'A vs. B' for the home side, 'A @ B' for the away side."""
    return F.when(is_home, F.concat(col(team), F.lit(" vs. "), col(opponent))).otherwise(
        F.concat(col(team), F.lit(" @ "), col(opponent)))


def home_flag(matchup: str | Column) -> Column:
    """1 when the matchup text contains 'vs.', else 0 (null text gives 0)."""
    return F.when(col(matchup).contains("vs."), F.lit(1)).otherwise(F.lit(0))


def opponent_code(matchup: str | Column) -> Column:
    """The opponent code: text after the last space of the matchup (null stays null)."""
    return F.substring_index(col(matchup), " ", -1)


def date_prefix(c: str | Column) -> Column:
    """First ten characters of an ISO timestamp string as a date (null if unparsable)."""
    return F.try_to_date(F.substring(col(c), 1, 10), "yyyy-MM-dd")


def season_of(game_id: str | Column) -> Column:
    """Two-digit season start year: characters 4-5 of the game id."""
    return F.substring(col(game_id), 4, 2).try_cast("int")


def canonical_code(c: str | Column) -> Column:
    """Map a team-code alias to its canonical code; other codes pass through."""
    mapping = F.create_map(*[F.lit(x) for kv in CODE_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, col(c)), col(c))


def clip0(c: str | Column) -> Column:
    """Floor at zero; null and NaN give null."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round half to even at ``digits`` decimals, without negative zero."""
    scale = float(10 ** digits)
    return F.rint(col(c) * scale) / scale + F.lit(0.0)


def clip_round(c: str | Column, digits: int = 1) -> Column:
    """Floor at zero, then round half to even."""
    return round_half_even(clip0(c), digits)


def verdict(prob: str | Column) -> Column:
    return F.when(col(prob) >= 0.5, F.lit("W")).otherwise(F.lit("L"))


def confidence(prob: str | Column) -> Column:
    p = col(prob)
    return F.when((p > 0.65) | (p < 0.35), F.lit("high")).otherwise(F.lit("medium"))


def factor_tag(factor: str | Column) -> Column:
    f = col(factor)
    return (F.when(f.isNull(), F.lit(None).cast("string"))
            .when(f < 0.95, F.lit("narrowed"))
            .when(f > 1.05, F.lit("widened"))
            .otherwise(F.lit("unchanged")))
