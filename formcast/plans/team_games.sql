-- Team-games from clean lines (CTE "clean"): summed points, home flag, opponent, result,
-- the other side's points, win label and margin.
WITH g AS (
  SELECT game_id, team_id, min(league_id) AS league_id, min(game_date) AS game_date,
    CAST(sum(pts) AS BIGINT) AS team_pts,
    max(CASE WHEN contains(matchup, 'vs.') THEN 1 ELSE 0 END) AS is_home,
    string_split(min(matchup), ' ')[-1] AS opponent, min(wl) AS wl
  FROM clean GROUP BY game_id, team_id
)
SELECT g.*, o.team_pts AS opp_pts,
  CASE WHEN g.team_pts > o.team_pts THEN 1 ELSE 0 END AS win,
  g.team_pts - o.team_pts AS margin
FROM g LEFT JOIN g o ON g.game_id = o.game_id AND g.team_id <> o.team_id
