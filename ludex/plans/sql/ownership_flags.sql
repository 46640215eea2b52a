SELECT c.game_id, NOT EXISTS (SELECT 1 FROM purchases p WHERE p.game_id = c.game_id AND p.user_id = 3) AS can_add
FROM (SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id) c
