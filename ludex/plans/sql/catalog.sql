SELECT g.game_id, g.name, g.discount, g.price, u.name AS developer, g.publish_date FROM games g JOIN users u ON g.developer_id = u.user_id
