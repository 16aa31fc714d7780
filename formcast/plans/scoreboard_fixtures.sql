-- Fallback scoreboard fixtures dated by request, with canonical team codes.
WITH board_docs AS (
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
)
SELECT * FROM board
