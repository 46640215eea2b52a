WITH per AS (
  SELECT g.*, (SELECT count(*) FROM purchases p WHERE p.game_id = g.game_id) AS copies,
         (SELECT avg(CAST(r.rating AS DOUBLE)) FROM reviews r WHERE r.game_id = g.game_id) AS avg_rating,
         coalesce((SELECT list_sort(list(DISTINCT t.genre)) FROM genres t WHERE t.game_id = g.game_id), []::VARCHAR[]) AS genres
  FROM games g)
SELECT developer_id, game_id, name, publish_date, avg_rating, copies,
       CAST(trunc(CAST(copies * discount * price AS HUGEINT) / 100.0) AS BIGINT) AS income,
       discount - 100 AS price_change_pct, genres
FROM per
