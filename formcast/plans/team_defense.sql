-- Team defence: points allowed per paired team-game with expanding, trailing and shrunk means.
WITH clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY player_id, game_id
      ORDER BY loaded_at, player_name NULLS FIRST, league_id NULLS FIRST, team_id NULLS FIRST,
               team NULLS FIRST, game_date NULLS FIRST, matchup NULLS FIRST, wl NULLS FIRST,
               minutes NULLS FIRST, pts NULLS FIRST, fgm NULLS FIRST, fga NULLS FIRST,
             fg_pct NULLS FIRST, fg3m NULLS FIRST, fg3a NULLS FIRST, fg3_pct NULLS FIRST, ftm NULLS FIRST,
             fta NULLS FIRST, ft_pct NULLS FIRST, oreb NULLS FIRST, dreb NULLS FIRST, reb NULLS FIRST,
             ast NULLS FIRST, stl NULLS FIRST, blk NULLS FIRST, tov NULLS FIRST, pf NULLS FIRST,
             plus_minus NULLS FIRST, season NULLS FIRST) AS rn
    FROM box_lines)
  WHERE rn = 1
), totals AS (
  SELECT game_id, team_id, min(league_id) AS league_id, min(game_date) AS game_date, sum(pts) AS pts
  FROM clean GROUP BY game_id, team_id
), allowed AS (
  SELECT a.*, b.pts AS pts_allowed
  FROM totals a JOIN totals b ON a.game_id = b.game_id AND a.team_id <> b.team_id
), league AS (
  SELECT league_id, avg(pts_allowed) AS l_mean FROM allowed GROUP BY league_id
)
SELECT a.game_id, a.team_id, a.league_id, a.game_date, CAST(a.pts AS BIGINT) AS pts,
  CAST(a.pts_allowed AS BIGINT) AS pts_allowed,
  CAST(row_number() OVER (PARTITION BY team_id ORDER BY game_date, game_id) AS INTEGER) AS team_game_num,
  avg(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS def_pts_allowed_avg,
  CASE WHEN count(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                                     ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
       THEN avg(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                                   ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS def_pts_allowed_roll_5,
  CASE WHEN count(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                                     ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) >= 2
       THEN avg(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                                   ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS def_pts_allowed_roll_10,
  (sum(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5 * l.l_mean)
    / (count(pts_allowed) OVER (PARTITION BY team_id ORDER BY game_date, game_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 5) AS def_pts_allowed_regularized
FROM allowed a JOIN league l ON a.league_id = l.league_id
