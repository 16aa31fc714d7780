-- One stat line per participating player of every completed document, both sides.
WITH docs AS (
  SELECT doc_id, file_name, league_id, landed_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM boxscore_docs
), parsed AS (
  SELECT *, CASE WHEN json_type(j, '$.game') = 'OBJECT' THEN json_extract(j, '$.game') END AS g
  FROM docs
), games AS (
  SELECT * FROM parsed
  WHERE g IS NOT NULL AND TRY_CAST(trim(g->>'$.gameStatus') AS INTEGER) = 3
), sides AS (
  SELECT doc_id, league_id, landed_at, g->>'$.gameId' AS game_id,
    TRY_CAST(left(g->>'$.gameTimeUTC', 10) AS DATE) AS game_date,
    json_extract(g, '$.homeTeam') AS side, g->>'$.awayTeam.teamTricode' AS opponent, 1 AS is_home,
    TRY_CAST(trim(g->>'$.homeTeam.score') AS INTEGER) AS own_score,
    TRY_CAST(trim(g->>'$.awayTeam.score') AS INTEGER) AS other_score
  FROM games
  UNION ALL
  SELECT doc_id, league_id, landed_at, g->>'$.gameId', TRY_CAST(left(g->>'$.gameTimeUTC', 10) AS DATE),
    json_extract(g, '$.awayTeam'), g->>'$.homeTeam.teamTricode', 0,
    TRY_CAST(trim(g->>'$.awayTeam.score') AS INTEGER), TRY_CAST(trim(g->>'$.homeTeam.score') AS INTEGER)
  FROM games
), entries AS (
  SELECT s.*, unnest(json_extract(side, '$.players[*]')) AS p FROM sides s
), lines AS (
  SELECT doc_id, TRY_CAST(trim(p->>'$.personId') AS BIGINT) AS player_id, p->>'$.name' AS player_name,
    league_id, TRY_CAST(trim(side->>'$.teamId') AS BIGINT) AS team_id, side->>'$.teamTricode' AS team,
    opponent, is_home, game_id, game_date,
    CASE WHEN is_home = 1 THEN concat(side->>'$.teamTricode', ' vs. ', opponent)
         ELSE concat(side->>'$.teamTricode', ' @ ', opponent) END AS matchup,
    CASE WHEN own_score > other_score THEN 'W' WHEN own_score < other_score THEN 'L' END AS wl,
    coalesce(TRY_CAST(regexp_extract(p->'$.statistics'->>'$.minutesCalculated', '^..([0-9]+)M', 1) AS INTEGER), 0) AS minutes,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.points') AS INTEGER), 0) AS pts,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.fieldGoalsMade') AS INTEGER), 0) AS fgm,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.fieldGoalsAttempted') AS INTEGER), 0) AS fga,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.fieldGoalsPercentage') AS DOUBLE), 0.0) AS fg_pct,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.threePointersMade') AS INTEGER), 0) AS fg3m,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.threePointersAttempted') AS INTEGER), 0) AS fg3a,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.threePointersPercentage') AS DOUBLE), 0.0) AS fg3_pct,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.freeThrowsMade') AS INTEGER), 0) AS ftm,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.freeThrowsAttempted') AS INTEGER), 0) AS fta,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.freeThrowsPercentage') AS DOUBLE), 0.0) AS ft_pct,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.reboundsOffensive') AS INTEGER), 0) AS oreb,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.reboundsDefensive') AS INTEGER), 0) AS dreb,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.reboundsTotal') AS INTEGER), 0) AS reb,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.assists') AS INTEGER), 0) AS ast,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.steals') AS INTEGER), 0) AS stl,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.blocks') AS INTEGER), 0) AS blk,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.turnovers') AS INTEGER), 0) AS tov,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.foulsPersonal') AS INTEGER), 0) AS pf,
    coalesce(TRY_CAST(trim(p->'$.statistics'->>'$.plusMinusPoints') AS DOUBLE), 0.0) AS plus_minus,
    TRY_CAST(substr(game_id, 4, 2) AS INTEGER) AS season,
    landed_at AS loaded_at, p->>'$.played' AS played
  FROM entries
)
SELECT doc_id, player_id, player_name, team_id, team, opponent, is_home, game_id, game_date, matchup, wl,
  minutes, pts, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, stl, blk, tov, pf, plus_minus, season
FROM lines
WHERE played IS DISTINCT FROM '0' AND minutes <> 0
