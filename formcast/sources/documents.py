"""Parsing landed JSON documents: box scores, schedules and the fallback scoreboard.

Bodies are parsed with ``from_json`` against declared schemas (never
inferred). Every statistic is read as text and cast with ``try_cast``, so a
missing, empty or junk value becomes 0 instead of failing the job. A body
that is not a complete JSON object (for example a truncated file) parses to a
null ``game`` and is set aside by :func:`quarantine_boxscores`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formcast.functions.columns import (canonical_code, date_prefix, duration_minutes,
                                        int_or_null, matchup_label, number_or_zero,
                                        result_flag, season_of)

# Box-score statistic fields and the stat-line columns they fill, in line order.
STAT_FIELDS = [
    ("minutesCalculated", "minutes"), ("points", "pts"), ("fieldGoalsMade", "fgm"),
    ("fieldGoalsAttempted", "fga"), ("fieldGoalsPercentage", "fg_pct"),
    ("threePointersMade", "fg3m"), ("threePointersAttempted", "fg3a"),
    ("threePointersPercentage", "fg3_pct"), ("freeThrowsMade", "ftm"),
    ("freeThrowsAttempted", "fta"), ("freeThrowsPercentage", "ft_pct"),
    ("reboundsOffensive", "oreb"), ("reboundsDefensive", "dreb"), ("reboundsTotal", "reb"),
    ("assists", "ast"), ("steals", "stl"), ("blocks", "blk"), ("turnovers", "tov"),
    ("foulsPersonal", "pf"), ("plusMinusPoints", "plus_minus"),
]
DOUBLE_STATS = {"fg_pct", "fg3_pct", "ft_pct", "plus_minus"}

_S = T.StringType()
PLAYER = T.StructType([
    T.StructField("personId", _S), T.StructField("name", _S), T.StructField("played", _S),
    T.StructField("statistics", T.StructType([T.StructField(f, _S) for f, _ in STAT_FIELDS])),
])
TEAM = T.StructType([
    T.StructField("teamId", _S), T.StructField("teamTricode", _S), T.StructField("score", _S),
    T.StructField("players", T.ArrayType(PLAYER)),
])
BOXSCORE = T.StructType([T.StructField("game", T.StructType([
    T.StructField("gameId", _S), T.StructField("gameStatus", _S),
    T.StructField("gameTimeUTC", _S), T.StructField("homeTeam", TEAM),
    T.StructField("awayTeam", TEAM),
]))])

SCHEDULE = T.StructType([T.StructField("leagueSchedule", T.StructType([
    T.StructField("seasonYear", _S),
    T.StructField("gameDates", T.ArrayType(T.StructType([
        T.StructField("gameDate", _S),
        T.StructField("games", T.ArrayType(T.StructType([
            T.StructField("gameId", _S), T.StructField("gameDateEst", _S),
            T.StructField("homeTeam", T.StructType([T.StructField("teamTricode", _S)])),
            T.StructField("awayTeam", T.StructType([T.StructField("teamTricode", _S)])),
        ]))),
    ]))),
]))])

SCOREBOARD = T.StructType([T.StructField("events", T.ArrayType(T.StructType([
    T.StructField("id", _S),
    T.StructField("competitions", T.ArrayType(T.StructType([
        T.StructField("competitors", T.ArrayType(T.StructType([
            T.StructField("homeAway", _S),
            T.StructField("team", T.StructType([T.StructField("abbreviation", _S)])),
        ]))),
    ]))),
])))])

REGULAR_SEASON = "002"

LINE_COLUMNS = ["player_id", "player_name", "league_id", "team_id", "team", "game_id", "game_date",
                "matchup", "wl", "minutes", "pts", "fgm", "fga", "fg_pct", "fg3m", "fg3a",
                "fg3_pct", "ftm", "fta", "ft_pct", "oreb", "dreb", "reb", "ast", "stl", "blk",
                "tov", "pf", "plus_minus", "season", "loaded_at"]


def _is_object(body: Column) -> Column:
    """True when the text is one complete JSON object."""
    return F.json_object_keys(body).isNotNull()


def parse_boxscores(docs: DataFrame) -> DataFrame:
    """Add ``game`` (the parsed game struct, null when the body is not a JSON
    object with a game object) and ``status`` (gameStatus as int)."""
    parsed = F.from_json(F.col("body"), BOXSCORE)["game"]
    return (docs.withColumn("game", F.when(_is_object(F.col("body")), parsed))
                .withColumn("status", int_or_null(F.col("game.gameStatus"))))


def completed_games(docs: DataFrame) -> DataFrame:
    """Documents that parse and hold a final game (gameStatus 3)."""
    return parse_boxscores(docs).filter(F.col("game").isNotNull() & (F.col("status") == 3))


REASONS = ("malformed", "not_final", "no_players")


def quarantine_boxscores(docs: DataFrame) -> DataFrame:
    """Documents that yield no usable game, with the first failing check of :data:`REASONS`."""
    parsed = parse_boxscores(docs)
    g = F.col("game")
    reason = (F.when(g.isNull(), F.lit("malformed"))
              .when(F.coalesce(F.col("status") != 3, F.lit(True)), F.lit("not_final"))
              .when(g["homeTeam"]["players"].isNull() | g["awayTeam"]["players"].isNull(),
                    F.lit("no_players")))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("doc_id", "file_name", "league_id", g["gameId"].alias("game_id"), "reason"))


def game_summaries(games: DataFrame) -> DataFrame:
    """One row per completed-game document: ids, teams, official scores, roster sizes."""
    g = F.col("game")
    return games.select(
        "doc_id", "league_id", g["gameId"].alias("game_id"),
        g["gameTimeUTC"].alias("game_time_utc"), date_prefix(g["gameTimeUTC"]).alias("game_date"),
        g["homeTeam"]["teamTricode"].alias("home_team"), g["awayTeam"]["teamTricode"].alias("away_team"),
        int_or_null(g["homeTeam"]["score"]).alias("home_score"),
        int_or_null(g["awayTeam"]["score"]).alias("away_score"),
        F.coalesce(F.array_size(g["homeTeam"]["players"]), F.lit(0)).alias("home_players"),
        F.coalesce(F.array_size(g["awayTeam"]["players"]), F.lit(0)).alias("away_players"),
        "landed_at",
    )


def flatten_boxscores(games: DataFrame) -> DataFrame:
    """One stat line per participating player on either side of each completed game.

    Entries with ``played == "0"`` or zero minutes are dropped; a missing
    ``played`` is kept. Each side is expanded with ``inline`` and its roster
    with ``explode``, so the work is per document and parallel across them.
    """
    g = F.col("game")
    home_score, away_score = int_or_null(g["homeTeam"]["score"]), int_or_null(g["awayTeam"]["score"])

    def side(team: str, other: str, own_score: Column, other_score: Column, home: bool) -> Column:
        return F.struct(
            g[team].alias("side"), g[other]["teamTricode"].alias("opponent"),
            F.lit(1 if home else 0).alias("is_home"),
            result_flag(own_score, other_score).alias("wl"))

    sides = games.select(
        "doc_id", "league_id", "landed_at",
        g["gameId"].alias("game_id"), date_prefix(g["gameTimeUTC"]).alias("game_date"),
        F.inline(F.array(side("homeTeam", "awayTeam", home_score, away_score, True),
                         side("awayTeam", "homeTeam", away_score, home_score, False))))
    players = sides.select("*", F.explode(F.col("side")["players"]).alias("p"))
    stats = F.col("p")["statistics"]
    stat_cols = [duration_minutes(stats["minutesCalculated"]).alias("minutes")]
    stat_cols += [number_or_zero(stats[field], "double" if name in DOUBLE_STATS else "int").alias(name)
                  for field, name in STAT_FIELDS[1:]]
    team = F.col("side")["teamTricode"]
    lines = players.select(
        "doc_id",
        F.trim(F.col("p")["personId"]).try_cast("bigint").alias("player_id"),
        F.col("p")["name"].alias("player_name"),
        "league_id",
        F.trim(F.col("side")["teamId"]).try_cast("bigint").alias("team_id"),
        team.alias("team"), "opponent", "is_home", "game_id", "game_date",
        matchup_label(team, F.col("opponent"), F.col("is_home") == 1).alias("matchup"),
        "wl", *stat_cols,
        season_of(F.col("game_id")).alias("season"),
        F.col("landed_at").alias("loaded_at"),
        F.col("p")["played"].alias("_played"),
    )
    return lines.filter(~F.col("_played").eqNullSafe("0") & (F.col("minutes") != 0)).drop("_played")


def schedule_fixtures(docs: DataFrame) -> DataFrame:
    """Regular-season fixtures listed in schedule documents, with the Eastern date
    and their position in the document (a game listed twice gives two rows)."""
    parsed = docs.select("league_id", F.from_json("body", SCHEDULE)["leagueSchedule"]["gameDates"].alias("d"))
    dates = parsed.select("league_id", F.posexplode("d").alias("date_pos", "day"))
    games = dates.select("league_id", "date_pos", F.posexplode(F.col("day")["games"]).alias("game_pos", "g"))
    return games.filter(F.col("g")["gameId"].startswith(REGULAR_SEASON)).select(
        "league_id", F.col("g")["gameId"].alias("game_id"),
        date_prefix(F.col("g")["gameDateEst"]).alias("game_date_est"),
        F.col("g")["homeTeam"]["teamTricode"].alias("home_team"),
        F.col("g")["awayTeam"]["teamTricode"].alias("away_team"),
        F.col("date_pos").cast("int"), F.col("game_pos").cast("int"))


def scoreboard_fixtures(docs: DataFrame) -> DataFrame:
    """Fixtures from the fallback scoreboard feed, dated by the request date.

    Per event: its first competition, the first home and the first away
    competitor; events lacking either side are dropped; code aliases map to
    canonical codes.
    """
    parsed = docs.select("doc_id", "league_id", "request_date",
                         F.when(_is_object(F.col("body")), F.from_json("body", SCOREBOARD)["events"]).alias("ev"))
    events = parsed.select("doc_id", "league_id", "request_date",
                           F.posexplode("ev").alias("event_pos", "e"))
    competitors = F.get(F.col("e")["competitions"], 0)["competitors"]

    def first(side: str) -> Column:
        return F.get(F.filter(competitors, lambda c: c["homeAway"] == side), 0)["team"]["abbreviation"]

    out = events.select(
        "doc_id", "league_id", F.try_to_date("request_date", "yyyyMMdd").alias("game_date"),
        F.col("event_pos").cast("int"),
        canonical_code(first("home")).alias("home_team"),
        canonical_code(first("away")).alias("away_team"))
    return out.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
