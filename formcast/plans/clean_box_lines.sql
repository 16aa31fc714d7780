-- One stored line per (player_id, game_id): the earliest loaded version.
SELECT player_id, game_id, team_id, league_id, game_date, minutes, pts, loaded_at
FROM (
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
