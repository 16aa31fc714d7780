-- The current published forecast per (player_id, game_id): latest run_date, then largest forecast_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY player_id, game_id
                               ORDER BY run_date DESC, forecast_id DESC) AS rn
  FROM forecast_log)
WHERE rn = 1
