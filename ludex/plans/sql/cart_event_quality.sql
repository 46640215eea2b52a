WITH per AS (SELECT event_id, count(*) AS copies, any_value(kind) AS kind, any_value(game_id) AS game_id FROM cart_events GROUP BY event_id),
r AS (
  SELECT event_id, 'redelivered' AS reason, copies FROM per WHERE copies > 1
  UNION ALL SELECT event_id, 'bad_kind', copies FROM per WHERE kind IS NULL OR kind NOT IN ('add', 'checkout', 'logout')
  UNION ALL SELECT event_id, 'add_without_game', copies FROM per WHERE kind = 'add' AND game_id IS NULL
  UNION ALL SELECT event_id, 'unknown_game', copies FROM per WHERE kind = 'add' AND game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT event_id, 'closing_with_game', copies FROM per WHERE kind IN ('checkout', 'logout') AND game_id IS NOT NULL)
SELECT * FROM r
