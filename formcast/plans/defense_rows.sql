-- Defence per paired team-game from team_games (CTE "team_games"): points allowed, league mean L,
-- and the expanding, trailing and shrunk means of earlier games.
WITH allowed AS (
  SELECT game_id, team_id, league_id, game_date, opp_pts AS pts_allowed
  FROM team_games WHERE opp_pts IS NOT NULL
), league AS (
  SELECT league_id, avg(pts_allowed) AS l_mean FROM allowed GROUP BY league_id
)
SELECT a.*, l.l_mean,
  CAST(row_number() OVER w AS INTEGER) AS team_game_num,
  avg(pts_allowed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS d_avg,
  CASE WHEN count(pts_allowed) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
       THEN avg(pts_allowed) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS d_r5,
  CASE WHEN count(pts_allowed) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) >= 2
       THEN avg(pts_allowed) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS d_r10,
  (sum(pts_allowed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5 * l.l_mean)
    / (count(pts_allowed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5) AS d_reg
FROM allowed a JOIN league l ON a.league_id = l.league_id
WINDOW w AS (PARTITION BY team_id ORDER BY game_date, game_id)
