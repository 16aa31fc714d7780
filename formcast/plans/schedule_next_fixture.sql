-- Each team's next regular-season game from the schedule alone, dated as_of + 1 to as_of + 7
-- (as_of is 2025-12-14); earliest date, then document position. Opponent resolved by league and code.
WITH sched AS (
  SELECT s.league_id, d.date_pos - 1 AS date_pos, d.day
  FROM schedule_docs s,
       LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(s.body, '$.leagueSchedule.gameDates'), 0) AS BIGINT) + 1)) AS date_pos) r0,
       LATERAL (SELECT r0.date_pos, json_extract(s.body, '$.leagueSchedule.gameDates[' || (r0.date_pos - 1) || ']') AS day) d
), entries AS (
  SELECT league_id, CAST(date_pos AS INTEGER) AS date_pos, CAST(gp - 1 AS INTEGER) AS game_pos,
    json_extract(day, '$.games[' || (gp - 1) || ']') AS gm
  FROM sched, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(day, '$.games'), 0) AS BIGINT) + 1)) AS gp) r1
), regular AS (
  SELECT league_id, gm->>'$.gameId' AS game_id, TRY_CAST(left(gm->>'$.gameDateEst', 10) AS DATE) AS game_date,
    gm->>'$.homeTeam.teamTricode' AS home_team, gm->>'$.awayTeam.teamTricode' AS away_team, date_pos, game_pos
  FROM entries WHERE starts_with(gm->>'$.gameId', '002')
), cands AS (
  SELECT league_id, game_id, game_date, home_team AS team, away_team AS opponent, 1 AS is_home, date_pos, game_pos FROM regular
  UNION ALL
  SELECT league_id, game_id, game_date, away_team, home_team, 0, date_pos, game_pos FROM regular
), ranked AS (
  SELECT t.team_id, c.*, row_number() OVER (PARTITION BY t.team_id ORDER BY game_date, date_pos, game_pos) AS rn
  FROM cands c JOIN teams t ON t.league_id = c.league_id AND t.team = c.team
  WHERE c.game_date BETWEEN DATE '2025-12-14' + 1 AND DATE '2025-12-14' + 7
)
SELECT r.team_id, r.league_id, r.team, r.game_id, r.game_date, r.opponent, o.team_id AS opponent_id, r.is_home
FROM ranked r LEFT JOIN teams o ON o.league_id = r.league_id AND o.team = r.opponent
WHERE r.rn = 1
