-- Counts of the newest version of each line against those of the earliest stored one.
SELECT * FROM (
WITH versions AS (
  SELECT player_id, game_id, loaded_at AS known_at, NULL AS doc_id,
    [minutes, pts, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf] AS counts
  FROM box_lines
  UNION ALL
  SELECT f.player_id, f.game_id, d.landed_at, f.doc_id,
    [minutes, pts, fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, stl, blk, tov, pf]
  FROM flattened f JOIN boxscore_docs d USING (doc_id)
  WHERE f.player_id IS NOT NULL AND f.game_id IN (SELECT game_id FROM box_lines)
), newest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY known_at DESC, doc_id DESC NULLS LAST) = 1
), pairs AS (
  SELECT n.*, s.loaded_at AS stored_at, s.pts AS pts_stored,
    [s.minutes, s.pts, s.fgm, s.fga, s.fg3m, s.fg3a, s.ftm, s.fta, s.oreb, s.dreb, s.reb, s.ast, s.stl,
     s.blk, s.tov, s.pf] AS old_counts
  FROM newest n LEFT JOIN stored s ON s.player_id = n.player_id AND s.game_id = n.game_id
), compared AS (
  SELECT *, CASE WHEN stored_at IS NULL THEN 16
    ELSE len(list_filter(range(1, 17), lambda i: counts[i] IS DISTINCT FROM old_counts[i])) END AS changed
  FROM pairs
  WHERE stored_at IS NULL OR doc_id IS NOT NULL OR known_at > stored_at
)
SELECT player_id, game_id, pts_stored, counts[2] AS pts_corrected, changed, known_at AS corrected_at
FROM compared WHERE changed > 0
)
