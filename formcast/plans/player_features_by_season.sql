-- Point features with windows restarted at each season of each player.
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
)
SELECT player_id, game_id, season,
  CAST(row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS INTEGER) AS game_num,
  CAST(coalesce(game_date - lag(game_date) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id), 3) AS INTEGER) AS days_rest,
  avg(pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS pts_roll_5,
  avg(pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pts_season_avg,
  CASE WHEN count(pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) >= 2
       THEN stddev_samp(pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS pts_std_5
FROM clean
