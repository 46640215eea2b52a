WITH c AS (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id),
sold AS (SELECT c.*, (SELECT count(*) FROM purchases p WHERE p.game_id = c.game_id) AS copies FROM c)
SELECT *, CAST(row_number() OVER (ORDER BY copies DESC, game_id) AS INTEGER) AS rank
FROM sold WHERE copies > 0
ORDER BY copies DESC, game_id LIMIT 100
