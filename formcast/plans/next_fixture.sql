-- Each team's next game in the week after the run date; schedule first, scoreboard as fallback.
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
), board_docs AS (
  SELECT doc_id, league_id, request_date,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
  FROM scoreboard_docs
), events AS (
  SELECT doc_id, league_id, request_date, CAST(ep - 1 AS INTEGER) AS event_pos,
    json_extract(j, '$.events[' || (ep - 1) || ']') AS e
  FROM board_docs, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(j, '$.events'), 0) AS BIGINT) + 1)) AS ep) r
), sides AS (
  SELECT doc_id, league_id, request_date, event_pos,
    list_filter(CAST(json_extract(e, '$.competitions[0].competitors[*]') AS JSON[]), lambda c: (c->>'$.homeAway') = 'home')[1]->>'$.team.abbreviation' AS home_raw,
    list_filter(CAST(json_extract(e, '$.competitions[0].competitors[*]') AS JSON[]), lambda c: (c->>'$.homeAway') = 'away')[1]->>'$.team.abbreviation' AS away_raw
  FROM events
), board AS (
  SELECT doc_id, league_id, strptime(request_date, '%Y%m%d')::DATE AS game_date, event_pos,
    coalesce(map_extract_value(MAP {'SA': 'SAS', 'NO': 'NOP', 'NY': 'NYK', 'GS': 'GSW', 'PHO': 'PHX', 'UTAH': 'UTA', 'WSH': 'WAS'}, home_raw), home_raw) AS home_team,
    coalesce(map_extract_value(MAP {'SA': 'SAS', 'NO': 'NOP', 'NY': 'NYK', 'GS': 'GSW', 'PHO': 'PHX', 'UTAH': 'UTA', 'WSH': 'WAS'}, away_raw), away_raw) AS away_team
  FROM sides WHERE home_raw IS NOT NULL AND away_raw IS NOT NULL
), cands AS (
  SELECT league_id, home_team AS team, away_team AS opponent, 1 AS is_home, game_date_est AS game_date,
         0 AS priority, date_pos AS p0, game_pos AS p1, 'schedule' AS source FROM regular
  UNION ALL
  SELECT league_id, away_team, home_team, 0, game_date_est, 0, date_pos, game_pos, 'schedule' FROM regular
  UNION ALL
  SELECT league_id, home_team, away_team, 1, game_date, 1, event_pos, doc_id, 'scoreboard' FROM board
  UNION ALL
  SELECT league_id, away_team, home_team, 0, game_date, 1, event_pos, doc_id, 'scoreboard' FROM board
), ranked AS (
  SELECT t.team_id, c.*, row_number() OVER (PARTITION BY t.team_id ORDER BY priority, game_date, p0, p1) AS rn
  FROM cands c JOIN teams t ON t.league_id = c.league_id AND t.team = c.team
  WHERE c.game_date BETWEEN DATE '2025-12-14' + 1 AND DATE '2025-12-14' + 7
)
SELECT team_id, game_date, opponent, is_home, source FROM ranked WHERE rn = 1
