-- Completed-game documents with teams, official scores and roster sizes.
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
)
SELECT doc_id, league_id, g->>'$.gameId' AS game_id, g->>'$.gameTimeUTC' AS game_time_utc,
  TRY_CAST(left(g->>'$.gameTimeUTC', 10) AS DATE) AS game_date,
  g->>'$.homeTeam.teamTricode' AS home_team, g->>'$.awayTeam.teamTricode' AS away_team,
  TRY_CAST(trim(g->>'$.homeTeam.score') AS INTEGER) AS home_score,
  TRY_CAST(trim(g->>'$.awayTeam.score') AS INTEGER) AS away_score,
  CAST(coalesce(json_array_length(g, '$.homeTeam.players'), 0) AS INTEGER) AS home_players,
  CAST(coalesce(json_array_length(g, '$.awayTeam.players'), 0) AS INTEGER) AS away_players,
  landed_at
FROM games
