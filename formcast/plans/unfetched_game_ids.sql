-- Scheduled regular-season games up to the run date neither stored nor landed complete.
WITH sched AS (
  SELECT s.league_id, d.date_pos - 1 AS date_pos, d.day
  FROM schedule_docs s,
       LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(s.body, '$.leagueSchedule.gameDates'), 0) AS BIGINT) + 1)) AS date_pos) r0,
       LATERAL (SELECT r0.date_pos, json_extract(s.body, '$.leagueSchedule.gameDates[' || (r0.date_pos - 1) || ']') AS day) d
), fixtures AS (
  SELECT league_id, CAST(date_pos AS INTEGER) AS date_pos, CAST(gp - 1 AS INTEGER) AS game_pos,
    json_extract(day, '$.games[' || (gp - 1) || ']') AS gm
  FROM sched, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(day, '$.games'), 0) AS BIGINT) + 1)) AS gp) r1
), regular AS (
  SELECT league_id, gm->>'$.gameId' AS game_id, TRY_CAST(left(gm->>'$.gameDateEst', 10) AS DATE) AS game_date_est,
    gm->>'$.homeTeam.teamTricode' AS home_team, gm->>'$.awayTeam.teamTricode' AS away_team, date_pos, game_pos
  FROM fixtures WHERE starts_with(gm->>'$.gameId', '002')
), docs AS (
  SELECT doc_id, file_name, league_id, landed_at,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM boxscore_docs
), parsed AS (
  SELECT *, CASE WHEN json_type(j, '$.game') = 'OBJECT' THEN json_extract(j, '$.game') END AS g
  FROM docs
), games AS (
  SELECT * FROM parsed
  WHERE g IS NOT NULL AND TRY_CAST(trim(g->>'$.gameStatus') AS INTEGER) = 3
), listed AS (
  SELECT game_id, league_id, game_date_est,
    row_number() OVER (PARTITION BY game_id ORDER BY game_date_est, league_id) AS rn
  FROM regular WHERE game_date_est <= DATE '2025-12-14'
)
SELECT league_id, game_id, game_date_est FROM listed
WHERE rn = 1
  AND game_id NOT IN (SELECT game_id FROM box_lines WHERE game_id IS NOT NULL)
  AND game_id NOT IN (SELECT g->>'$.gameId' FROM games WHERE g->>'$.gameId' IS NOT NULL)
