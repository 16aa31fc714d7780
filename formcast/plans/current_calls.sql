-- The current published win call per (game_id, team_id): latest run_date, then largest call_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, team_id ORDER BY run_date DESC, call_id DESC) AS rn
  FROM win_calls)
WHERE rn = 1
