-- Regular-season fixtures of the schedule documents with document positions.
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
)
SELECT * FROM regular
