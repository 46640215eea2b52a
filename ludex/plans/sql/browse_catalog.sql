WITH c AS (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id),
sold AS (SELECT c.*, (SELECT count(*) FROM purchases p WHERE p.game_id = c.game_id) AS copies FROM c),
top AS (SELECT *, CAST(row_number() OVER (ORDER BY copies DESC, game_id) AS INTEGER) AS rank
        FROM sold WHERE copies > 0 ORDER BY copies DESC, game_id LIMIT 100),
dec AS (SELECT top.*,
          coalesce((SELECT list_sort(list(DISTINCT t.genre)) FROM genres t WHERE t.game_id = top.game_id), []::VARCHAR[]) AS genres,
          top.discount - 100 AS price_change_pct, CAST(year(top.publish_date) AS INTEGER) AS year,
          NOT EXISTS (SELECT 1 FROM purchases p WHERE p.game_id = top.game_id AND p.user_id = 3) AS can_add
        FROM top)
SELECT * FROM dec WHERE year > 0 AND year <= 2020 AND price > 0 AND price <= 100 AND list_contains(genres, 'action')
